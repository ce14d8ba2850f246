"""Repeated windows, spelling variants and centroid clusters against plain computations on small rows."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import centroids, repeated_windows, spelling

DOCS = "doc_id bigint, text string, doc string, marks int"


def documents(spark, texts, first=0):
    """Rows with columns whose names the operators use inside."""
    return spark.createDataFrame([(k, text, "own", 1) for k, text in enumerate(texts, first)], DOCS)


def without_windows(texts, length):
    """(words, removed spans as a set of places, kept text) of each text, by looking at every window."""
    seen, found = set(), []
    for text in texts:
        words = (text or "").encode().split()
        gone = set()
        for k in range(len(words) - length + 1):
            window = tuple(words[k:k + length])
            if window in seen:
                gone.update(range(k, k + length))
            seen.add(window)
        found.append((len(words), gone, b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return found


def odd_passages():
    """Made-up texts that share passages, some with few different words, and odd ones."""
    rng = random.Random(7)

    def prose(n, words=3000):
        return " ".join(f"w{rng.randrange(words)}" for _ in range(n))

    common = prose(150)
    texts = [None, "", " \t\n", "one", prose(19), common, common, "a b " * 200, "a b " * 30, "é x\x1fy " * 25,
             common.replace(" ", "\r\n\t"), prose(400, 2), prose(300, 2), "x" * 5000]
    for _ in range(12):
        words = common.split()
        texts.append(" ".join([prose(rng.randrange(30)), *words[rng.randrange(60):rng.randrange(80, 150)], prose(40)]))
    return texts


@pytest.mark.parametrize("length", [2, 5, 20])
def test_windows_that_occurred_before_go(spark, length):
    texts = odd_passages()
    rows = sorted(repeated_windows.remove_windows(documents(spark, texts), length).collect(), key=lambda row: row.doc_id)
    got = [(row.n_words, {k for a, b in row.spans for k in range(a, b)}, row.kept) for row in rows]
    assert got == without_windows(texts, length)


def test_windows_in_a_full_sketch_and_in_cut_texts(spark, monkeypatch):
    monkeypatch.setattr(repeated_windows, "merged_sketch", lambda texts, length: np.full(2**25, 255, np.uint8))
    texts = [text for text in odd_passages() if text]
    texts.append(" ".join(texts) * 3)
    want = without_windows(texts, 20)
    got = sorted(repeated_windows.remove_windows(documents(spark, texts)).collect(), key=lambda row: row.doc_id)
    assert [row.kept for row in got] == [kept for _, _, kept in want]


def test_sketch_grows_with_the_repeated_parts(spark, monkeypatch):
    """Few windows that occur once may pass for repeated ones, however many texts there are."""
    monkeypatch.setattr(repeated_windows, "repeated_parts", lambda texts, length: texts)
    for n in (10, 1_000_000):
        spread = F.shiftrightunsigned(F.xxhash64("id"), 24).alias("part")
        held = spark.range(n).select(spread)
        sketch = repeated_windows.merged_sketch(held, 20)
        assert len(sketch) * 8 <= max(32 * n, 2**20)
        parts, others = (np.array([row.part for row in spark.range(a, a + 1000).select(spread).collect()], np.uint64)
                         for a in (0, n + 1000))
        assert repeated_windows.in_sketch(sketch, parts[:n]).all()
        assert repeated_windows.in_sketch(sketch, others).mean() < 0.01


def test_long_texts_are_cut_into_pieces_with_every_window_once(monkeypatch):
    monkeypatch.setattr(repeated_windows, "GROUP_BYTES", 1000)
    text = " ".join(str(k) for k in range(2000)).encode() + b" \n" + b"x" * 3000
    windows = []
    for word, piece in repeated_windows.cut_pieces(text, 20):
        words = piece.split()
        windows += [(word + k, words[k:k + 20]) for k in range(len(words) - 19)]
    words = text.split()
    assert windows == [(k, words[k:k + 20]) for k in range(len(words) - 19)]


def test_windows_of_rows_without_or_with_repeated_ids(spark):
    passage = " ".join(f"w{k}" for k in range(30))
    rows = [(None, passage), (1, passage), (1, passage), (1, "x " + passage), (2, passage + " y")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = Counter((row.doc_id, row.kept) for row in repeated_windows.remove_windows(docs).collect())
    assert kept == {(None, passage): 1, (1, ""): 2, (1, "x"): 1, (2, "y"): 1}
    assert repeated_windows.remove_windows(docs.limit(0)).count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(diagonal + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_pairs_of_a_sorted_list():
    rng = random.Random(3)
    for size in range(1, 9):
        words = sorted({"".join(rng.choices("aéb", k=size + rng.randrange(2))) for _ in range(60)})
        want = [(i, j) for i in range(len(words)) for j in range(i + 1, len(words)) if edits(words[i], words[j]) == 1]
        assert list(spelling.one_edit_apart(words)) == want


def test_spelling_variants_match_all_pairs(spark):
    rng = random.Random(9)
    words = {"".join(rng.choices("aàb", k=rng.randrange(5, 9))): rng.choice([1, 4, 5, 6, 25, 30, 160]) for _ in range(150)}
    texts = [None, "", "1 2-3", *(f"{word.replace('a', 'A')}," * n for word, n in words.items())]
    listed = {word: n for word, n in words.items() if len(word) >= 6 and n >= 5}
    want = {}
    for word, n in listed.items():
        near = [(-m, other) for other, m in listed.items() if edits(word, other) == 1]
        form = min(near, default=(0, None))
        want[word] = (form[1] if -form[0] >= 5 * n else None, n, len(near))
    got = {row.word: row for row in spelling.spelling_variants(documents(spark, texts)).collect()}
    assert {word: (row.form, row.n, row.n_near) for word, row in got.items()} == want
    for word, row in got.items():
        while want[word][0]:
            word = want[word][0]
        assert row.root == word
        assert row.form_n == (listed[row.form] if row.form else None)
    assert spelling.spelling_variants(documents(spark, texts[:3])).count() == 0


def plain_clusters(rows, clusters, rounds, seed=3):
    rows = sorted(rows, key=lambda row: (row[0] is None, sha256(f"{seed}:{row[0]}".encode()).hexdigest(), row[1]))
    vectors = np.array([row[1] for row in rows], np.int64)
    centres = vectors[:clusters].copy()
    for _ in range(rounds):
        nearest = ((vectors[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        for k in range(len(centres)):
            if (nearest == k).any():
                centres[k] = vectors[nearest == k].sum(axis=0) // (nearest == k).sum()
    squares = ((vectors[:, None] - centres) ** 2).sum(axis=2)
    found = zip((row[0] for row in rows), squares.argmin(axis=1).tolist(), squares.min(axis=1).tolist(), strict=True)
    return sorted(found, key=str), centres.tolist()


@pytest.mark.parametrize(("clusters", "spread"), [(1, 9), (5, 2), (8, 4000), (500, 3)])
def test_clusters_match_plain_rounds(spark, monkeypatch, clusters, spread):
    monkeypatch.setattr(centroids, "BLOCK_ROWS", 40)
    rng = random.Random(clusters)
    rows = [(k // 2 if k < 20 else k, [rng.randrange(-spread, spread) / 4 for _ in range(3)]) for k in range(300)]
    rows += [(None, [0.25, 0.0, 0.5]), (None, [1e3, 1e3, -1e3]), *rows[:5]]
    unusable = [(900, None), (901, []), (902, [1.0, None, 2.0]), (903, [1.0, float("nan"), 2.0]), (904, [1.0] * 4),
                (905, [float("inf"), 0.0, 0.0]), (906, [1e30, 0.0, 0.0])]
    vectors = (spark.createDataFrame(rows + unusable, "vec_id bigint, embedding array<double>").withColumn("id", F.lit("own"))
               .withColumn("cluster", F.lit(1)))
    found, centres = centroids.cluster_vectors(vectors, clusters, 6, dimensions=3, scale=4)
    want = plain_clusters([(i, [int(4 * x) for x in vector]) for i, vector in rows], clusters, 6)
    assert (sorted(map(tuple, found.collect()), key=str), centres.tolist()) == want
    assert centroids.cluster_vectors(vectors.limit(0), dimensions=3)[0].count() == 0
