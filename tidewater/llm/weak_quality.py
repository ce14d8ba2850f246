"""Document quality without hand-made labels.

Several simple labellers look at a text and call it good, bad, or nothing. They
overlap and err, so expectation-maximisation estimates how often each is right from
how they agree over all documents; no true label is needed. The resulting chance
that a document is good is the label from which a linear scorer learns. It sees
hashed shapes of the words, so it also judges texts on which all labellers are silent.

One pass over the texts keeps votes and hashed shapes in a small table; everything
after it works on that table.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from tidewater.llm.tables import read_table, saved

GOOD, BAD, SILENT = 1, 0, 2
BUCKETS = 4096
# Words that a worker remembers: how many, and the longest of them in characters.
REMEMBERED, LONGEST_REMEMBERED = 1_000_000, 64
LETTERS = re.compile(r"[^\W\d_]+")
SENTENCE_SIGNS = ".,;:!?'\"()-"


@dataclass
class Traits:
    """What the labellers look at. Shares lie between 0 and 1."""

    n_words: int
    distinct_words: float
    repeated_next: float  # words that equal the word before
    capitals: float  # of ASCII letters
    odd_signs: float  # signs that prose rarely has, per character
    ended_sentences: float  # sentence ends per word
    short_words: float  # words of up to three characters
    distinct_lines: float


_CLASS = np.zeros(256, np.int64)
_CLASS[ord("a"):ord("z") + 1] = 1
_CLASS[ord("A"):ord("Z") + 1] = 2
_CLASS[[k for k in range(33, 127) if not chr(k).isalnum() and chr(k) not in SENTENCE_SIGNS]] = 3
_CLASS[[ord(x) for x in ".!?"]] = 4


def traits(text: str, words: list[str]) -> Traits:
    n = max(len(words), 1)
    _, lower, upper, odd, ends = np.bincount(_CLASS[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)],
                                             minlength=5).tolist()
    lines = [line for line in text.split("\n") if line]
    return Traits(len(words), len(set(words)) / n, sum(map(eq, words, words[1:])) / n, upper / max(upper + lower, 1),
                  odd / max(len(text), 1), ends / n, sum([len(word) < 4 and word.isalpha() for word in words]) / n,
                  len(set(lines)) / max(len(lines), 1))


def between(value: float, bad: float, good: float) -> int:
    """Bad from ``bad`` on, good up to ``good``, silent in between (or the other way round if bad < good)."""
    if bad > good:
        return BAD if value >= bad else GOOD if value <= good else SILENT
    return BAD if value <= bad else GOOD if value >= good else SILENT


LABELLERS: dict[str, Callable[[Traits], int]] = {
    "length": lambda x: BAD if x.n_words < 3 else GOOD if x.n_words > 50 else SILENT,
    "variety": lambda x: between(x.distinct_words * min(x.n_words, 400) ** 0.25, 1.0, 2.0) if x.n_words > 20 else SILENT,
    "stutter": lambda x: between(x.repeated_next, 0.1, 0.03),
    "capitals": lambda x: between(x.capitals, 0.3, 0.1),
    "odd signs": lambda x: between(x.odd_signs, 0.03, 0.005),
    "sentences": lambda x: between(x.ended_sentences, 0.01, 0.04) if x.n_words > 20 else SILENT,
    "small words": lambda x: between(x.short_words, 0.12, 0.25) if x.n_words > 20 else SILENT,
    "lines": lambda x: between(x.distinct_lines, 0.5, 0.9),
}


def word_shape(word: str) -> str:
    """Kind of letters, signs and length: "Xx.5" for "Then."."""
    shape = LETTERS.sub(lambda m: "x" if m[0].islower() else "X" if m[0].isupper() else "Xx", word)
    return f"{re.sub(r'\d+', '0', shape)[:8]}{min(len(word), 12)}"


class Reader:
    """Votes and hashed word shapes of texts; it remembers the shapes of words."""

    def __init__(self) -> None:
        self.known: dict[str, int] = {}

    def bucket(self, word: str) -> int:
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        found = xxh32_intdigest(word_shape(word).encode("utf-8", "replace")) % (BUCKETS - 2) + 2
        if len(word) <= LONGEST_REMEMBERED:
            self.known[word] = found
        return found

    def read(self, text: str | None) -> tuple[int, list[int], list[float]]:
        """(votes as digits in base 3, buckets, weights); bucket 0 is the constant, bucket 1 holds repeated words."""
        words = (text or "").split()
        seen = traits(text or "", words)
        votes = 0
        for labeller in LABELLERS.values():
            votes = votes * 3 + labeller(seen)
        known = self.known
        own = np.array([known.get(word) or self.bucket(word) for word in words], np.int64)
        buckets, n = np.unique(own, return_counts=True)
        weights = np.sqrt(n / max(len(words), 1))
        return votes, [0, 1, *buckets.tolist()], [1.0, seen.repeated_next ** 0.5, *weights.tolist()]


def vote_table(patterns: np.ndarray) -> np.ndarray:
    """[pattern, labeller] votes of base-3 numbers."""
    powers = 3 ** np.arange(len(LABELLERS))[::-1]
    return patterns[:, None] // powers % 3


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray, steps: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns and how many documents have them.

    Returns the chance of each pattern's documents to be good, and [labeller, class,
    vote] the chance of each vote given the class (0 bad, 1 good) where the labeller
    votes at all. It starts from the belief that one bad vote makes a document bad.
    """
    good = np.where((votes == BAD).any(1), 0.1, 0.9)
    given = np.zeros((votes.shape[1], 2, 2))
    for _ in range(steps):
        before = good
        weight = np.stack([counts * (1 - good), counts * good])
        for k in range(votes.shape[1]):
            for vote in (BAD, GOOD):
                given[k, :, vote] = weight[:, votes[:, k] == vote].sum(1) + 0.5
        given /= given.sum(2, keepdims=True)
        odds = np.full(len(votes), np.log((weight[1].sum() + 1) / (weight[0].sum() + 1)))
        for k in range(votes.shape[1]):
            said = votes[:, k] != SILENT
            odds[said] += np.log(given[k, 1, votes[said, k]] / given[k, 0, votes[said, k]])
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(good - before).max(initial=0) < 1e-6:
            break
    return good, given


def fit_scorer(buckets: list[np.ndarray], weights: list[np.ndarray], goal: np.ndarray, passes: int = 300,
               ridge: float = 1e-5) -> np.ndarray:
    """Weights of a logistic model over hashed buckets, by gradient descent with per-weight step sizes."""
    model = np.zeros(BUCKETS)
    if not len(goal):
        return model
    row = np.repeat(np.arange(len(goal)), [len(x) for x in buckets])
    column, value = np.concatenate(buckets), np.concatenate(weights)
    squares = np.full(BUCKETS, 1e-8)
    for _ in range(passes):
        chance = 1 / (1 + np.exp(-np.bincount(row, model[column] * value, len(goal))))
        slope = np.bincount(column, (chance - goal)[row] * value, BUCKETS) / len(goal) + ridge * model
        squares += slope**2
        model -= slope / np.sqrt(squares)
    return model


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fitted_rows: int = 20_000,
                  threshold: float = 0.5) -> DataFrame:
    """(id, score, weak_label, kept) of every row.

    ``score`` is the linear scorer's chance that the text is good, ``weak_label`` the
    chance by the labellers' votes alone, and ``kept`` says whether the score reaches
    ``threshold``. Votes are counted over all documents; the scorer's weights are fitted
    on about ``fitted_rows`` of them. Null counts as empty, and an empty text is bad.
    """
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = Reader()
        for frame in frames:
            rows = [reader.read(text) for text in frame["_text"]]
            yield pd.DataFrame(rows, columns=["votes", "buckets", "weights"]).assign(_id=frame["_id"])

    kind = docs.schema[id_col].dataType.simpleString()
    # Ids cross pandas as text: it would turn whole numbers beside a null into floating-point ones.
    table = saved(docs.select(F.col(id_col).cast("string").alias("_id"), F.col(text_col).alias("_text"))
                  .mapInPandas(read, "votes int, buckets array<int>, weights array<float>, _id string")
                  .withColumn("_id", F.col("_id").cast(kind)), "quality-votes")
    patterns = table.groupBy("votes").count().toPandas().sort_values("votes")
    numbers = patterns["votes"].to_numpy(np.int64)
    good, _ = estimate_accuracies(vote_table(numbers), patterns["count"].to_numpy(float))
    chance = dict(zip(numbers.tolist(), good.tolist(), strict=True))

    share = min(1.0, fitted_rows / max(int(patterns["count"].sum()), 1))
    chosen = table.where(F.shiftrightunsigned(F.xxhash64("_id", F.lit(3)), 11) < int(share * 2**53)).toPandas()
    model = fit_scorer(list(chosen["buckets"]), list(chosen["weights"]), chosen["votes"].map(chance).to_numpy(float))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sums = np.array([model[b] @ w for b, w in zip(frame["buckets"], frame["weights"], strict=True)], float)
            scores = np.where(frame["empty"], 0.0, 1 / (1 + np.exp(-sums)))
            yield pd.DataFrame({"_id": frame["_id"], "score": scores, "weak_label": frame["votes"].map(chance)})

    scored = (table.withColumn("empty", F.size("buckets") == 2).withColumn("_id", F.col("_id").cast("string"))
              .mapInPandas(score, "_id string, score double, weak_label double"))
    return scored.select(F.col("_id").cast(kind).alias(id_col), "score", "weak_label",
                         (F.col("score") >= threshold).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by the weakly supervised scorer, and whether it is worth keeping."""
    return score_quality(read_table(spark, tables_dir, "documents"))
