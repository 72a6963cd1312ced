"""Column-level building blocks: text cleaning, file names, display fields and the hashed-token embedder."""

from talefinder.functions.embedding import presence_vector, token_buckets, tokens, word_windows
from talefinder.functions.text import (
    WHITESPACE,
    audio_skip_reason,
    episode_id,
    file_name,
    heading,
    is_blank,
    is_eligible_audio,
    line_count,
    normalise_text,
    prompt,
    snippet,
    strip,
    word_count,
    words,
)

__all__ = [
    "WHITESPACE",
    "audio_skip_reason",
    "episode_id",
    "file_name",
    "heading",
    "is_blank",
    "is_eligible_audio",
    "line_count",
    "normalise_text",
    "presence_vector",
    "prompt",
    "snippet",
    "strip",
    "token_buckets",
    "tokens",
    "word_count",
    "word_windows",
    "words",
]
