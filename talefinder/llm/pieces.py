"""SentencePiece encoding and decoding with a shared-prefix search.

The vocabulary is a SentencePiece model file with merge scores and byte
fallback. Texts are cut at spaces into marked words, which never share a piece.
A batch's distinct new words are sorted, which makes them a trie, and the trie
is walked depth-first: the forward state of a prefix (the piece that ends there)
is worked out once and reused by every word that begins with it.

The forward step is a Viterbi step whose transitions are either free or barred:
a piece may follow another only if the merge rules keep the two apart. One
piece passes for each prefix, so ids equal those of the model's own encoder.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from talefinder.llm.batches import hand_over_few
from talefinder.llm.held import held

MARK = "▁"
#: Stands for a mark that a text itself holds, which is spelled in bytes so that it comes back; no character of its own.
STAND_IN = "\ufdd0"
CLOSING = ".,;:!?%$#&*|)]}\"'"
KEPT_WORDS = 250_000
SLICE_CHARS = 1_000_000
CHARS_PER_WORD = SLICE_CHARS // KEPT_WORDS  # texts encoded at once, per word kept
_WORDS = re.compile(" *[^ ]+| +$")


class PieceCodec:
    """Encodes and decodes texts with one model; keeps a bounded number of words it has seen."""

    def __init__(self, model: bytes, kept_words: int = KEPT_WORDS):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [sp.id_to_piece(i) for i in range(sp.vocab_size())]
        plain = [i for i in range(len(pieces)) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        self.ids = {pieces[i]: i for i in plain}
        self.model = sp
        self.pairs = {p[i - 2 : i] for p in self.ids for i in range(2, len(p) + 1)}
        self.bytes_ = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.end, self.size = sp.eos_id(), len(pieces)
        self.spelled = [b""] * len(pieces)
        for i in plain:
            self.spelled[i] = pieces[i].replace(MARK, " ").encode()
        for b, i in enumerate(self.bytes_):
            self.spelled[i] = bytes([b])
        self.known: dict[str, bytes] = {}
        self.kept_words = kept_words
        #: Finds pieces in a word; with each, which pieces it may follow, as far as asked.
        self.pieces, self.follows = ahocorasick.Automaton(), [{} for _ in self.ids]
        for p, answers in zip(self.ids, self.follows):
            self.pieces.add_word(p, (len(p), p, answers))
        self.pieces.make_automaton()
        self.asked = 0
        self.packed = {p: np.array([i], "<i4").tobytes() for p, i in self.ids.items()}
        self.newline = self._packed("\n")

    def _ids(self, pieces: Iterable[str]) -> list[int]:
        ids: list[int] = []
        for p in pieces:
            ids += [self.ids[p]] if p in self.ids else [self.bytes_[b] for b in p.encode("utf-8", "replace")]
        return ids

    def _packed(self, piece: str) -> bytes:
        return np.array([self.bytes_[b] for b in (MARK if piece == STAND_IN else piece).encode("utf-8", "replace")], "<i4").tobytes()

    def _ask(self, before: str, piece: str) -> bool:
        """Whether the merge rules keep the two pieces apart; a line end shuts out what comes before them."""
        if self.asked > self.kept_words:
            self.asked = 0
            for answers in self.follows:
                answers.clear()
        joined = self.model.encode("\n" + (before + piece).replace(MARK, " "))
        self.asked += 1
        return joined[2:] == self._ids(filter(None, (before, piece)))

    def _learn(self, keys: Iterable[str]) -> None:
        """Encodes words, sorted so that common prefixes are walked once.

        A word's key is its text after the mark; one without a mark has a line end before it.
        """
        ends, packed, last, before = self.pieces.iter, self.packed, [""], ""
        for key in sorted(keys):
            word, shared = key[1:] if key[:1] == "\n" else MARK + key, 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :]
            # All pieces in the word, by their ends. A character that ends none stands alone.
            for at, (size, piece, answers) in ends(word):
                if at + 1 < len(last):
                    continue
                while len(last) <= at:
                    last.append(word[len(last) - 1])
                ahead = last[at + 1 - size]
                if (free := answers.get(ahead)) is None:
                    free = answers[ahead] = self._ask(ahead, piece)
                if free:
                    last.append(piece)
            while len(last) <= len(word):
                last.append(word[len(last) - 1])
            before, parts, end = word, [], len(word)
            while end:
                piece = last[end]
                parts.append(packed.get(piece) or self._packed(piece))
                end -= len(piece)
            parts.reverse()
            self.known[key] = b"".join(parts)

    def _know(self, words: set[str]) -> None:
        """Makes sure that all these words are known. Closing marks that no piece joins to a word are encoded apart."""
        known, unknown = self.known, words - self.known.keys()
        if len(known) + len(unknown) > self.kept_words:  # words in use stay
            known = self.known = {w: known[w] for w in words if w in known}
        closed, open_ = [], set()
        for word in unknown:
            stem = word.rstrip(CLOSING)
            if stem and stem != "\n" and len(stem) < len(word) and word[len(stem) - 1 : len(stem) + 1] not in self.pairs:
                closed.append((word, stem, "\n" + word[len(stem) :]))
                open_.update(closed[-1][1:])
            else:
                open_.add(word)
        self._learn(open_ - known.keys())
        for word, stem, marks in closed:
            known[word] = known[stem] + known[marks]

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Piece ids of each text. A null or empty text has none."""
        cut, new = [], set()
        for text in texts:
            lines = []
            for line in (" " + text if text else "").replace(MARK, STAND_IN).split("\n"):
                if "  " in line or line.endswith(" "):
                    words = [w[1:].replace(" ", MARK) if w[0] == " " else "\n" + w for w in _WORDS.findall(line)]
                else:
                    words = line.split(" ")
                    if first := words[0]:
                        words[0] = "\n" + first
                    else:
                        del words[0]
                lines.append(words)
                new.update(words)
            cut.append(lines)
        self._know(new)
        known = self.known
        return [np.frombuffer(self.newline.join([b"".join([known[w] for w in words]) for words in lines]), "<i4") for lines in cut]

    def decode(self, ids: Iterable[int]) -> str:
        """The text that was encoded."""
        return b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "replace")[1:]


def codec(model: bytes, kept_words: int = KEPT_WORDS) -> PieceCodec:
    """One codec per model and Python process, so that words stay known from task to task."""
    return held(("pieces", hash(model), kept_words), lambda: PieceCodec(model, kept_words))


def slices(texts: Sequence[str | None], chars: int = SLICE_CHARS) -> Iterable[slice]:
    """Runs of texts of a bounded total length (or a single longer text)."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size > chars:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def with_pieces(docs: DataFrame, model: bytes, text: str = "text", ids: str = "piece_ids", restored: str | None = None, kept_words: int = KEPT_WORDS) -> DataFrame:
    """``docs`` with the piece ids of ``text`` in the array column ``ids``.

    ``restored`` names a boolean column to add: whether the ids decode to the
    same text. Null text has null ids (and counts as restored), empty text an
    empty array. Columns of ``docs`` with the new names are replaced; all others
    pass through as they are. With fewer ``kept_words``, Python processes need
    less memory and more time.
    """
    hand_over_few(docs.sparkSession)
    found = StructType([StructField(ids, ArrayType(IntegerType()))] + ([StructField(restored, BooleanType())] if restored else []))

    none = pa.array([], pa.struct([(ids, pa.list_(pa.int32()))] + ([(restored, pa.bool_())] if restored else [])))

    @F.arrow_udf(found)
    def encode(texts: pa.Array) -> pa.Array:
        own, parts = codec(model, kept_words), [none]
        for part in slices(texts := texts.to_pylist(), CHARS_PER_WORD * kept_words):
            encoded = own.encode(some := texts[part])
            bounds = np.r_[0, np.cumsum([len(e) for e in encoded])].astype(np.int32)
            columns = [pa.ListArray.from_arrays(bounds, np.concatenate(encoded), mask=pa.array([t is None for t in some]))]
            if restored:
                columns.append(pa.array([own.decode(e.tolist()) == (t or "") for e, t in zip(encoded, some)]))
            parts.append(pa.StructArray.from_arrays(columns, found.names))
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(parts)

    # Only the text goes to Python, and only ids come back. The other columns wait in one struct, so that names can't clash.
    whole = docs.select(F.struct("*").alias("doc"), encode(F.col(text)).alias("found"))
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in found.names or c == text]
    return whole.select(*kept, *(F.col("found")[c].alias(c) for c in found.names))


def decode_column(ids: Column | str, model: bytes) -> Column:
    """Texts of a column of piece ids; null stays null."""

    @F.pandas_udf(StringType())
    def decode(arrays: pd.Series) -> pd.Series:
        return pd.Series([None if a is None else codec(model).decode(a.tolist()) for a in arrays], dtype=object)

    return decode(ids)
