"""The byte-level vocabulary of a ``tokenizers`` file, for the faster encoder."""

from __future__ import annotations

import json

import tiktoken

#: Splits a text into stretches that are encoded one by one.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_of_character() -> dict[str, int]:
    """Which byte each character of a vocabulary entry stands for: printable Latin-1 characters for themselves, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_encoding(file: bytes) -> tiktoken.Encoding:
    """An encoder with the ids of a byte-level BPE file; its ids equal those of ``tokenizers`` for the same file.

    Pass ``allowed_special="all"`` to read special tokens in a text as such.
    """
    content, byte = json.loads(file), byte_of_character()
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    ranks = {bytes(map(byte.__getitem__, entry)): i for entry, i in content["model"]["vocab"].items() if entry not in special}
    return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
