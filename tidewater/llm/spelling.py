"""Grouping of spelling variants: each rare word with the frequent word that is one edit away.

One edit touches one third of a word and leaves the letters before and after it as they are.
So words meet in three kinds of blocks, whose words agree outside one third. A block is a
sorted list. Each of its words is compared with the ones after it by the edit matrix, of which
only the diagonal and its two neighbours matter. The matrix has a row for each letter of the
listed word; as far as that word begins like the one before it, the rows are still right.
Once all cells of a row exceed one edit, every word with the same beginning is skipped.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import saved

# Letters of the Latin alphabet with accents; the two arithmetic signs among them count too.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
LAST = "\U0010ffff"


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n): how often each word occurs in all texts, with A to Z in lower case."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch.column(0):
                found.update(WORD.findall(text.as_py().lower().decode()))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                             ["word", "n"])

    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).cast("binary"))
    return texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def shared_beginning(a: str, b: str) -> int:
    return next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def one_edit_apart(words: list[str]) -> Iterator[tuple[int, int]]:
    """Places of all pairs in a sorted list that differ by one inserted, deleted or replaced letter.

    The words must be different, and their lengths must differ by one at most.
    """
    shared = [0, *(shared_beginning(a, b) for a, b in pairwise(words))]
    for i, query in enumerate(words):
        letters = query + "\0\0"
        # Row d compares the first d letters of a listed word with the first d - 1, d and d + 1 of the query.
        rows = [(1, 0, 1)] * (len(letters) + 1)
        j = i + 1
        while j < len(words):
            word, following = words[j], j + 1
            for d in range(shared[j] + 1, len(word) + 1):
                before, same, after = rows[d - 1]
                letter = word[d - 1]
                if letter != letters[d - 2]:
                    before += 1
                if before > same:
                    before = same + 1
                if letter != letters[d - 1]:
                    same += 1
                if same > after:
                    same = after + 1
                if same > before:
                    same = before + 1
                if letter != letters[d]:
                    after += 1
                if after > same:
                    after = same + 1
                rows[d] = before, same, after
                if before > 1 and same > 1 and after > 1:
                    following = bisect_left(words, word[:d] + LAST, j + 1)
                    break
            else:
                if rows[len(word)][len(query) - len(word) + 1] == 1:
                    yield i, j
            j = following


def blocks(words: DataFrame) -> DataFrame:
    """(short, third, head, tail, word, n): each word in the blocks in which it may meet a near one.

    ``short`` is the length of the shorter word of a pair, ``third`` the part in which they
    differ; both begin with ``head`` and end with ``tail``.
    """
    length = F.char_length("word")
    placed = (words.select("word", "n", F.explode(F.array(length, length - 1)).alias("short"))
              .select("word", "n", "short", F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))).alias("third")))
    start, stop = (F.floor(F.col("short") * (F.col("third") + k) / 3).cast("int") for k in (0, 1))
    return placed.select("short", "third", F.left("word", start).alias("head"),
                         F.right("word", F.col("short") - stop).alias("tail"), "word", "n")


def differ_in(third: int, short: int, a: str, b: str) -> bool:
    """Whether two words agree outside that third of the shorter one."""
    start, rest = short * third // 3, short - short * (third + 1) // 3
    return a[:start] == b[:start] and a[len(a) - rest:] == b[len(b) - rest:]


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n) of the words that have a near one: how many, and the most frequent of them."""
    def of_block(short: int, third: int, listed: list[str], counts: list[int]) -> Iterator[tuple[str, int, str, int]]:
        near: dict[int, list[int]] = {}
        for i, j in one_edit_apart(listed):
            a, b = listed[i], listed[j]
            # Two longer words meet in another block; two that also meet for an earlier third count there.
            if min(len(a), len(b)) == short and not any(differ_in(k, short, a, b) for k in range(third)):
                near.setdefault(i, []).append(j)
                near.setdefault(j, []).append(i)
        for i, others in near.items():
            n, form = min((-counts[j], listed[j]) for j in others)
            yield listed[i], len(others), form, -n

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[str, int, str, int]] = []
        for (short, third, _, _), block in groupby(rows(batches), key=lambda row: row[:4]):
            listed, counts = zip(*(row[4:] for row in block), strict=True)
            if len(listed) > 1:
                found += of_block(short, third, list(listed), list(counts))
            if len(found) > 10_000:
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in found], schema)
                found = []
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in found], schema)

    schema = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())])
    block = ["short", "third", "head", "tail"]
    ordered = blocks(words).repartition(*block).sortWithinPartitions(*block, "word")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best")
    return (ordered.mapInArrow(compare, "word string, n_near bigint, form string, form_n bigint")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
            .select("word", "n_near", "best.form", (-F.col("best.n")).alias("form_n")))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): the end of the chain of forms that starts at each word of (word, form).

    Every round doubles the steps taken; a form is several times as frequent as its word, so
    chains are short and have no circle.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        step = saved(roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"),
                                                                F.col("_next").isNotNull().alias("_moved")), "spelling-roots")
        if step.where("_moved").isEmpty():
            return step.drop("_moved")
        roots = step.drop("_moved")


def spelling_variants(docs: DataFrame, letters: int = 6, occurrences: int = 5, ratio: int = 5,
                      text_col: str = "text") -> DataFrame:
    """(word, form, root, n, n_near, form_n) of each word with at least so many letters and occurrences.

    Words are near if one inserted, deleted or replaced letter turns one into the other.
    The form of a word is the most frequent near word (of equals the first in code-point order) if it
    occurs at least ``ratio`` times as often, else null. The root is the last form of the
    chain, or the word itself. Null and empty texts hold no words; repeated rows count each.
    """
    if letters < 2 or ratio < 2:
        raise ValueError("letters and ratio must be at least 2")
    words = saved(count_words(docs, text_col).where((F.char_length("word") >= letters) & (F.col("n") >= occurrences)),
                  "spelling-words")
    clear = F.col("form_n") >= ratio * F.col("n")
    found = saved(words.join(near_words(words), "word", "left")
                  .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                          F.when(clear, F.col("form")).alias("form"), F.when(clear, F.col("form_n")).alias("form_n")),
                  "spelling-forms")
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near",
                                                    "form_n")
