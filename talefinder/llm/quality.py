"""Quality classifier trained from overlapping heuristics instead of labels.

Simple labellers each point out one kind of junk: shouting, symbol noise, table
debris, repeated words. None is right alone. Expectation-maximisation estimates,
from how often their votes occur together over the whole corpus, how reliable
each one is and how likely each combination of votes means junk. These posterior
labels train a linear scorer on hashed words and word shapes, which then judges
every text, also where the labellers are silent.

Toxic texts are often well written, so labellers of abusive words are weighed
apart from the others. Their posterior lowers a text's score by itself.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from talefinder.llm.abuse import CONTEMPT, INSULT, KINDS
from talefinder.llm.batches import hand_over_few
from talefinder.llm.held import held

WORD_BUCKETS, SHAPE_BUCKETS = 1 << 16, 1 << 10
#: Further features: words equal to the one before, words seen earlier in the text.
AGAIN, SEEN = WORD_BUCKETS + SHAPE_BUCKETS, WORD_BUCKETS + SHAPE_BUCKETS + 1
FEATURES = SEEN + 1
KEPT_WORDS = 150_000
SHORT = 10  # a shorter text counts as having so many words, the missing ones in order
STRETCH = 300  # words among which repetition is measured, since any long text says most of its words again

_LETTERS = re.compile(r"[^\W\d_]+")


class WordCodes(dict):
    """Per word: its bucket, its shape's bucket, and flags for capitals, symbols, bare marks and abuse."""

    def __missing__(self, word: str) -> int:
        if len(self) > KEPT_WORDS:  # the first words seen are the frequent ones
            first = dict(islice(self.items(), KEPT_WORDS // 2))
            self.clear()
            self.update(first)
        if (stem := word.rstrip(".,")).isalpha():  # nearly all words; the general way gives the same
            plain, marks, capitals = stem, len(word) - len(stem), len(stem) > 1 and stem.isupper()
            return self._keep(word, plain, ("A" if capitals else "a") + word[len(stem) :], capitals | (marks > 1) << 1)
        shape = _LETTERS.sub(lambda m: "A" if m[0].isupper() and len(m[0]) > 1 else "a", re.sub(r"\d+", "0", word))
        plain = "".join(_LETTERS.findall(word))
        marks = sum(not c.isalnum() for c in word)
        flags = (len(plain) > 1 and plain.isupper()) | (marks > 1 and bool(plain)) << 1 | (not any(map(str.isalnum, word))) << 2
        return self._keep(word, plain, shape, flags)

    def _keep(self, word: str, plain: str, shape: str, flags: int) -> int:
        plain = plain.lower()
        bucket, flags = xxhash.xxh64_intdigest(plain) % WORD_BUCKETS, flags | KINDS.get(plain, 0) << 3
        code = self[word] = bucket | xxhash.xxh64_intdigest(shape) % SHAPE_BUCKETS << 16 | flags << 26
        return code


def _codes(text: str | None) -> np.ndarray:
    words = (text or "").split()
    return np.fromiter(map(held("words", WordCodes).__getitem__, words), np.int64, len(words))


def _repeats(codes: np.ndarray) -> tuple[int, int]:
    """Words equal to the one before, and words seen earlier."""
    return int((codes[1:] == codes[:-1]).sum()), len(codes) - len(np.unique(codes))


#: Name and least share of a text's words, per labeller.
LABELLERS = {"shouting": 0.5, "symbols": 0.3, "debris": 0.2, "stutter": 0.2, "recital": 0.6, "few plain words": 0.3}


#: Labellers of toxic texts; their votes follow those above.
ABUSE_LABELLERS = ("insult", "contempt", "several abusive words")
ABUSE_BIT = len(LABELLERS)


def _abuse_votes(codes: np.ndarray) -> int:
    """One bit per labeller that calls the text toxic."""
    kinds = codes[codes >= 1 << 29] >> 29
    return int((kinds == INSULT).any()) | int((kinds == CONTEMPT).any()) << 1 | (len(kinds) > 1) << 2


def votes(text: str | None) -> int:
    """One bit per labeller that calls the text junk or toxic."""
    codes = _codes(text)
    abuse = _abuse_votes(codes) << ABUSE_BIT
    flags, n = codes >> 26, max(len(codes), SHORT)
    seen = sum(_repeats(codes[at : at + STRETCH])[1] for at in range(0, len(codes), STRETCH))
    shares = [np.count_nonzero(flags & bits) / n for bits in (1, 2, 4)]
    shares += [_repeats(codes)[0] / n, seen / n, np.count_nonzero(flags & 6) / n]
    return abuse | sum((share >= least) << i for i, (share, least) in enumerate(zip(shares, LABELLERS.values())))


def vote_posteriors(counts: dict[int, int], rounds: int = 100, labellers: int = len(LABELLERS)) -> dict[int, float]:
    """Probability of junk (or toxicity) for each combination of votes, from how often each occurs."""
    patterns = np.array(list(counts), np.int64)
    n = np.array(list(counts.values()), float)
    fired = (patterns[:, None] >> np.arange(labellers) & 1).astype(float)
    junk, hit, slip = 0.2, np.full(labellers, 0.3), np.full(labellers, 0.01)
    posterior = np.zeros(len(n))
    for _ in range(rounds):
        of = lambda p: np.exp(fired @ np.log(p) + (1 - fired) @ np.log(1 - p))
        bad, good = junk * of(hit), (1 - junk) * of(slip)
        posterior = bad / (bad + good)
        # Weak priors keep the rates off 0 and 1; labellers slip rarely by design.
        junk = (posterior @ n + 1) / (n.sum() + 5)
        hit = ((posterior * n) @ fired + 3) / (posterior @ n + 10)
        slip = np.minimum((((1 - posterior) * n) @ fired + 1) / ((1 - posterior) @ n + 100), 0.02)
    return dict(zip(patterns.tolist(), posterior.tolist()))


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(feature, share of words) of one text, each feature once."""
    codes = _codes(text)
    if not len(codes):
        return np.empty(0, np.int64), np.empty(0)
    again, seen = _repeats(codes)
    index, count = np.unique(np.r_[codes & 0xFFFF, WORD_BUCKETS + (codes >> 16 & 0x3FF)], return_counts=True)
    return np.r_[index, AGAIN, SEEN], np.r_[count, again, seen] / len(codes)


@dataclass(frozen=True)
class Scorer:
    """Weights of a linear model over the features of a text, and how likely each combination of abuse votes means toxic."""

    weights: np.ndarray
    bias: float
    toxic: tuple[float, ...] = (0.0,) * (1 << len(ABUSE_LABELLERS))

    def score(self, text: str | None) -> float:
        """Probability that a text is well made; a text without words has no evidence against it but no use: 0."""
        return self._made_well(_codes(text))

    def worth(self, text: str | None) -> float:
        """Probability that a text is good: the lesser of those that it is well made and that it is not toxic."""
        codes = _codes(text)
        return min(self._made_well(codes), 1 - self.toxic[_abuse_votes(codes)])

    def _made_well(self, codes: np.ndarray) -> float:
        if not len(codes):
            return 0.0
        w, (again, seen) = self.weights, _repeats(codes)
        total = w[codes & 0xFFFF].sum() + w[WORD_BUCKETS + (codes >> 16 & 0x3FF)].sum() + again * w[AGAIN] + seen * w[SEEN]
        return float(1 / (1 + np.exp(-np.clip(self.bias + total / len(codes), -50, 50))))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, rounds: int = 300, rate: float = 0.5, decay: float = 1e-5) -> Scorer:
    """Logistic regression of soft labels on sparse rows, by gradient steps scaled per feature; both classes weigh the same."""
    index, value = np.concatenate([r[0] for r in rows]), np.concatenate([r[1] for r in rows])
    row = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
    share = float(np.clip(good.mean(), 1e-3, 1 - 1e-3))
    weight = good / share / 2 + (1 - good) / (1 - share) / 2
    w, bias, squares, bias_square = np.zeros(FEATURES), 0.0, np.full(FEATURES, 1e-8), 1e-8
    for _ in range(rounds):
        score = bias + np.bincount(row, w[index] * value, len(rows))
        error = weight * (1 / (1 + np.exp(-np.clip(score, -50, 50))) - good) / len(rows)
        step = np.bincount(index, error[row] * value, FEATURES) + decay * w
        squares += step**2
        bias_square += error.sum() ** 2
        w -= rate * step / np.sqrt(squares)
        bias -= rate * error.sum() / np.sqrt(bias_square)
    return Scorer(w, bias)


def train(docs: DataFrame, text: str = "text", sample: int = 4000, seed: int = 11) -> Scorer | None:
    """A scorer for the texts of ``docs``; None if there are none.

    Votes are counted over all texts. The scorer itself is fitted on about
    ``sample`` texts drawn at random, with their posterior labels.
    """
    hand_over_few(docs.sparkSession)
    vote = F.pandas_udf(lambda texts: pd.Series([votes(t) for t in texts], dtype="int64"), LongType())
    counts = {r["votes"]: r["n"] for r in docs.select(vote(F.col(text)).alias("votes")).groupBy("votes").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    junk, abuse = Counter(), Counter(dict.fromkeys(range(1 << len(ABUSE_LABELLERS)), 0))
    for vote_bits, n in counts.items():
        junk[vote_bits % (1 << ABUSE_BIT)] += n
        abuse[vote_bits >> ABUSE_BIT] += n
    posterior, toxic = vote_posteriors(junk), vote_posteriors(abuse, labellers=len(ABUSE_LABELLERS))
    toxic = (0.0, *(toxic[v] for v in range(1, len(toxic))))  # silence is no evidence

    @F.pandas_udf("votes long, index array<int>, value array<float>")
    def labelled(texts: pd.Series) -> pd.DataFrame:
        rows = [(votes(t), *features(t)) for t in texts]
        return pd.DataFrame(rows, columns=["votes", "index", "value"])

    drawn = docs.select(text).where(F.rand(seed) < sample / sum(counts.values())).select(labelled(F.col(text)).alias("r")).select("r.*").collect()
    if not drawn:
        return replace(fit([features("")], np.ones(1)), toxic=toxic)
    scorer = fit([(np.array(r["index"], np.int64), np.array(r["value"])) for r in drawn], np.array([1 - posterior.get(r["votes"] % (1 << ABUSE_BIT), 0.5) for r in drawn]))
    return replace(scorer, toxic=toxic)


def quality(text: Column | str, scorer: Scorer) -> Column:
    """Probability that a text is good: well made and not toxic. Null and blank texts score 0."""
    return F.pandas_udf(lambda texts: pd.Series([scorer.worth(t) for t in texts], dtype="float64"), "double")(text)
