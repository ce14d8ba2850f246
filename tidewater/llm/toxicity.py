"""Toxicity scores that see through disguised spelling.

Words such as "1d10t", "s.t.u.p.i.d", "m o r o n" or "looooser" come out of a noisy
channel: someone meant a word and wrote some letters as digits or signs, repeated
them or pulled them apart. Every reading of such a token is a path through a
lattice of characters; Viterbi decoding picks the path that a character model of
the corpus and the cost of each disguise make likeliest. A token that has just one
reading stays as it is.

The scorer then knows restored words only. For each word and word beginning it
counts, over all labelled documents, how many toxic and clean ones hold it. A beginning
that two or three different words of a document share counts on its own too: many forms
of one word can speak for toxicity where a single form doesn't. The three words of a
document that speak most for toxicity go into a logistic model.

The words that speak for toxicity are a table without a limit on its size. Workers get
a filter of bounded size made from it, which drops most other words where documents are
read; an exact join with the table follows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from tidewater.llm.exact_dedup import text_hash
from tidewater.llm.hash_filter import HashFilter, marked_words, maybe_marked
from tidewater.llm.tables import read_table, saved

# Letters that a digit or sign may stand for.
DISGUISES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l",
}
SEPARATORS = " .-_*~'"
# Costs in nats: reading a sign as a letter or as itself, dropping a separator or keeping it as a word break,
# and reading a run of three or more equal letters as one or two of them.
AS_LETTER, AS_SIGN, DROPPED, BREAK, ONE, TWO = 0.5, 4.0, 0.5, 3.0, 0.5, 0.7
ALPHABET = 27  # a to z, and 0 for everything else
EDGES = re.compile(r"^[^\w$@|+€£]+|[^\w$@|+€£]+$|([$@|+€£])\1+$|^([$@|+€£])\2+")
UNCLEAR = re.compile(r"[^\W\d_][\W\d_]+[^\W\d_]|^[\d@$!|+€£]+[^\W\d_]|[^\W\d_][\d@$!|+€£]+$|([^\W\d_])\1\1")
BEGINNINGS = (4, 5, 6)
# Different words of a document that share a beginning, and what turns its hash into that of the numbered feature.
SHARED_BY = {2: 0x2545F4914F6CDD1D, 3: 0x5851F42D4C957F2D}
# Tokens that a worker remembers: how many, and the longest of them in characters.
REMEMBERED, LONGEST_REMEMBERED = 1_000_000, 64


def character_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """-log P(third | first two) of folded characters, [27, 27, 27], counted over every whole text."""
    code = np.zeros(256, np.int64)
    code[ord("a"):ord("z") + 1] = code[ord("A"):ord("Z") + 1] = np.arange(1, ALPHABET)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(ALPHABET**3, np.int64)
        for frame in frames:
            for text in frame["text"]:
                codes = code[np.frombuffer(b"  " + text.encode("utf-8", "surrogatepass") + b"  ", np.uint8)]
                total += np.bincount(codes[:-2] * ALPHABET**2 + codes[1:-1] * ALPHABET + codes[2:],
                                     minlength=ALPHABET**3)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"cell": seen, "n": total[seen]})

    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"))
    cells = texts.mapInPandas(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full(ALPHABET**3, 0.5)
    counts[cells["cell"].to_numpy(np.int64)] += cells["n"].to_numpy(float)
    counts = counts.reshape(ALPHABET, ALPHABET, ALPHABET)
    return -np.log(counts / counts.sum(axis=2, keepdims=True))


class Restorer:
    """Reads disguised tokens with a character model."""

    def __init__(self, model: np.ndarray) -> None:
        self.cost = model.tolist()

    @staticmethod
    def lattice(token: str) -> list[list[tuple[str, float]]]:
        """For each place, the strings it may stand for and the cost of reading it so."""
        places = []
        for sign, run in groupby(token):
            length = len(list(run))
            if sign in DISGUISES:
                places += [[*((letter, AS_LETTER) for letter in DISGUISES[sign]), (sign, AS_SIGN)]] * length
            elif sign in SEPARATORS:
                places.append([("", DROPPED), (" ", BREAK)])
            elif length > 2:
                places.append([(sign, ONE), (sign * 2, TWO)])
            else:
                places.append([(sign * length, 0.0)])
        return places

    def decode(self, token: str) -> str:
        """The likeliest reading of a token: the cheapest path through its lattice."""
        best = {(0, 0): (0.0, "")}
        for place in [*self.lattice(token), [(" ", 0.0)]]:
            reached: dict[tuple[int, int], tuple[float, str]] = {}
            for (before, last), (cost, text) in best.items():
                for read, extra in place:
                    a, b, total = before, last, cost + extra
                    for letter in read:
                        c = ord(letter) - 96 if "a" <= letter <= "z" else 0
                        total += self.cost[a][b][c]
                        a, b = b, c
                    if (a, b) not in reached or (total, text + read) < reached[a, b]:
                        reached[a, b] = (total, text + read)
            best = reached
        return min(best.values())[1]

    def words(self, token: str) -> list[str]:
        """The restored words of one lower-case token; signs at its edges don't count."""
        token = EDGES.sub("", token)
        return self.decode(token).split() if UNCLEAR.search(token) else [token] if token else []


def tokens(text: str | None) -> set[str]:
    """Lower-case tokens of a text; three or more single characters in a row are one token, spaces included."""
    found = (text or "").lower().split()
    alone = [k for k, token in enumerate(found) if len(token) == 1]
    distinct = set(found)
    if len(alone) > 2:
        cuts = [0, *(k for k, (a, b) in enumerate(pairwise(alone), 1) if b != a + 1), len(alone)]
        distinct.update(" ".join(found[alone[a]:alone[b - 1] + 1]) for a, b in pairwise(cuts) if b - a > 2)
    return distinct


def word_features(word: str) -> list[int]:
    """Hashes of a word and of its beginnings, as signed integers."""
    parts = [word + "$", *(word[:n] for n in BEGINNINGS if len(word) >= n)]
    return [xxh3_64_intdigest(part.encode("utf-8", "surrogatepass")) - 2**63 for part in parts]


class DocumentFeatures:
    """Finds the features of documents, word by word; it remembers tokens that it has met.

    With ``wanted``, features outside it are left out.
    """

    def __init__(self, characters: np.ndarray, wanted: Container[int] | None = None) -> None:
        self.restorer = Restorer(characters)
        self.wanted = wanted
        self.known: dict[str, list[tuple[str, list[int], list[int]]]] = {}

    def _look_up(self, token: str) -> list[tuple[str, list[int], list[int]]]:
        """Each word of a token with its own features and the beginnings that it may share."""
        wanted, found = self.wanted, []
        for word in self.restorer.words(token):
            own = word_features(word)
            beginnings = own[1:]
            if wanted is not None:
                own = [x for x in own if x in wanted]
                beginnings = [x for x in beginnings if any(x ^ mark in wanted for mark in SHARED_BY.values())]
            if own or beginnings:
                found.append((word, own, beginnings))
        return found

    def of(self, text: str | None) -> list[list[int]]:
        """The features of each different word of a text."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known, found = self.known, {}
        for token in tokens(text):
            hits = known.get(token)
            if hits is None:
                hits = self._look_up(token)
                if len(token) <= LONGEST_REMEMBERED:
                    known[token] = hits
            for word, own, beginnings in hits:
                found[word] = own, beginnings
        held = Counter(chain.from_iterable(beginnings for _, beginnings in found.values()))
        shared = {x: [x ^ mark for least, mark in SHARED_BY.items() if n >= least] for x, n in held.items() if n > 1}
        if self.wanted is not None:
            shared = {x: [y for y in marked if y in self.wanted] for x, marked in shared.items()}
        return [own + [y for x in beginnings if x in shared for y in shared[x]] for own, beginnings in found.values()]


@dataclass
class ToxicityModel:
    """A character model, the words that speak for toxicity, and the weights of the logistic model.

    ``lexicon`` is a table (feature, toxic, clean) with the toxic and clean documents
    that hold each feature; ``marks`` is its filter for workers.
    """

    characters: np.ndarray
    lexicon: DataFrame
    marks: pa.Table
    share: float
    weights: np.ndarray | None = None


def _count_features(labelled: DataFrame, characters: np.ndarray) -> DataFrame:
    """(feature, toxic, clean): labelled documents that hold each feature."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = DocumentFeatures(characters)
        for frame in frames:
            found: dict[int, list[np.ndarray]] = {0: [], 1: []}
            for text, label in zip(frame["text"], frame["label"], strict=True):
                own = set(chain.from_iterable(features.of(text)))
                found[label].append(np.fromiter(own, np.int64, len(own)))
            for label, arrays in found.items():
                held, n = np.unique(np.concatenate([np.array([], np.int64), *arrays]), return_counts=True)
                yield pd.DataFrame({"feature": held, "toxic": n * label, "clean": n * (1 - label)})

    rows = labelled.mapInPandas(count, "feature bigint, toxic bigint, clean bigint")
    return rows.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _labelled(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str, text_col: str) -> DataFrame:
    """(_id, text, label) of the documents that ``labels`` marks 0 or 1.

    Only texts that pass a filter of the labelled ids are shuffled. There may be as many
    labels as documents, so they are never broadcast.
    """
    marks = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).cast(docs.schema[id_col].dataType).alias("_id"), F.col(label_col).cast("int").alias("label"))
    texts = docs.select(F.col(id_col).alias("_doc"), F.coalesce(text_col, F.lit("")).alias("text"))
    likely = maybe_marked(texts, F.xxhash64("_doc"), marked_words(marks, F.xxhash64("_id")))
    return likely.join(marks.hint("merge"), F.col("_doc") == F.col("_id")).select("_id", "text", "label")


def train_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id",
                   text_col: str = "text", fitted_rows: int = 20_000) -> ToxicityModel:
    """Learn from the documents that ``labels`` marks 0 or 1; null labels are left out.

    The character model and the feature counts cover all rows. The lexicon holds every
    feature that at least two toxic documents have and whose odds for toxicity are over
    twice the average. The four weights of the logistic model are fitted on about
    ``fitted_rows`` rows.
    """
    characters = character_model(docs, text_col)
    labelled = saved(_labelled(docs, labels, label_col, id_col, text_col), "toxicity-labelled")
    total, toxic = labelled.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0))).first()
    share = (toxic + 0.5) / (total + 1)
    odds = (F.col("toxic") + 10 * share) / (F.col("clean") + 10 * (1 - share))
    lexicon = saved(_count_features(labelled.select("text", "label"), characters)
                    .where((F.col("toxic") > 1) & (odds > 2 * share / (1 - share))), "toxicity-lexicon")
    model = ToxicityModel(characters, lexicon, marked_words(lexicon, F.col("feature")).toArrow(), share)

    fraction = min(1.0, fitted_rows / max(total, 1))
    chosen = labelled.where(F.shiftrightunsigned(F.xxhash64("_id", F.lit(5)), 11) < int(fraction * 2**53))
    rows = _strongest_words(_found_words(chosen, model, ["label"]), model, ["label"]).toPandas()
    model.weights = fit_logistic(rows[["a", "b", "c"]].to_numpy(float), rows["label"].to_numpy(float))
    return model


def _found_words(docs: DataFrame, model: ToxicityModel, carried: list[str]) -> DataFrame:
    """(_row, ``carried``, words) of every row, saved: the features of each word that may be in the lexicon."""
    characters, marks = model.characters, model.marks
    numbered = docs.select(F.monotonically_increasing_id().alias("_row"), *carried, "text")
    kept = ["_row", *carried]
    words = T.StructField("words", T.ArrayType(T.ArrayType(T.LongType())))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = DocumentFeatures(characters, HashFilter(marks))
        for batch in batches:
            found = [[word for word in features.of(text) if word] for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept),
                                              pa.array(found, pa.list_(pa.list_(pa.int64())))], [*kept, "words"])

    # Saved, so that row numbers stay the same when a lost executor's tasks run again.
    return saved(numbered.mapInArrow(find, T.StructType([*(numbered.schema[name] for name in kept), words])),
                 "toxicity-words")


def _evidence(toxic: Column, clean: Column, share: float) -> Column:
    """Log odds for toxicity beyond the average document's, drawn to 0 where few documents were seen."""
    seen = 10.0
    return F.log((toxic + seen * share) / (clean + seen * (1 - share))) - float(np.log(share / (1 - share)))


def _strongest_words(found: DataFrame, model: ToxicityModel, carried: list[str]) -> DataFrame:
    """(``carried``, a, b, c) of every row: the evidence of its three strongest words, 0 where there are fewer.

    A column ``label`` takes the document's own part out of the counts.
    """
    toxic, clean = F.col("toxic"), F.col("clean")
    label = ["label"] if "label" in carried else []
    if label:
        toxic = F.greatest(toxic - F.col("label"), F.lit(0))
        clean = F.greatest(clean - (1 - F.col("label")), F.lit(0))
    features = (found.select("_row", *label, F.posexplode("words").alias("word", "features"))
                .select("_row", *label, "word", F.explode("features").alias("feature")))
    levels = features.join(model.lexicon, "feature").select("_row", "word", _evidence(toxic, clean, model.share).alias("level"))
    words = levels.groupBy("_row", "word").agg(F.max("level").alias("level"))
    top = words.groupBy("_row").agg(F.sort_array(F.collect_list("level"), asc=False).alias("levels"))
    strongest = [F.greatest(F.coalesce(F.get("levels", F.lit(k)), F.lit(0.0)), F.lit(0.0)).alias(name)
                 for k, name in enumerate("abc")]
    return found.drop("words").join(top, "_row", "left").select(*carried, *strongest)


def fit_logistic(inputs: np.ndarray, labels: np.ndarray, ridge: float = 0.1, steps: int = 50) -> np.ndarray:
    """Weights of a logistic model, the constant first, by Newton's method; without rows all are 0."""
    inputs = np.column_stack([np.ones(len(inputs)), inputs])
    weights = np.zeros(inputs.shape[1])
    penalty = ridge * np.diag([1e-3, *[1.0] * (len(weights) - 1)])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (chance - labels) + penalty @ weights
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + penalty
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _scored(docs: DataFrame, model: ToxicityModel, id_col: str, text_col: str) -> DataFrame:
    """(_id, _hash, score) of every row, with the hash of its text."""
    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(F.col(id_col).alias("_id"), text_hash(text).alias("_hash"), text.alias("text"))
    carried = ["_id", "_hash"]
    constant, *weights = model.weights.tolist()
    total = reduce(lambda so_far, part: so_far + part[0] * F.col(part[1]), zip(weights, "abc", strict=True), F.lit(constant))
    return (_strongest_words(_found_words(rows, model, carried), model, carried)
            .select(*carried, (1 / (1 + F.exp(-total))).alias("score")))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every row: the chance, 0 to 1, that its text is toxic. Null counts as empty."""
    return _scored(docs, model, id_col, text_col).select(F.col("_id").alias(id_col), "score")


def held_out(id_col: str = "doc_id"):
    """A third of all documents, by the checksum of their id, whose labels are never learned from."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more.

    Texts decide, not ids: rows without an id or with a repeated one are judged like any other.
    """
    scores = _scored(docs, train_toxicity(docs, labels), "doc_id", "text")
    rejected = scores.where(F.col("score") >= threshold).select(F.col("_hash").alias("_rejected")).distinct()
    return docs.join(rejected, text_hash(F.coalesce(docs["text"], F.lit(""))) == F.col("_rejected"), "left_anti")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of the documents that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")
    model = train_toxicity(docs, labels.where(~held_out()))
    return (score_toxicity(docs, model)
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")))
