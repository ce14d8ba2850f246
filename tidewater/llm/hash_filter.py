"""A filter of bounded size for keys of any number.

Each 64-bit hash sets one of 2^27 marks, 64 marks to a word. A key whose mark is
missing is surely not in the set; a key whose mark is there may be, so an exact join
follows. However many keys there are, the filter has at most 2^21 words, 32 MB.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARK_BITS = 27


def _word(key_hash: Column) -> Column:
    return F.shiftrightunsigned(key_hash, 64 - MARK_BITS + 6)


def _mark(key_hash: Column) -> Column:
    """A word with the one mark that a hash sets."""
    place = F.shiftrightunsigned(key_hash, 64 - MARK_BITS).bitwiseAND(F.lit(63)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), place)


def marked_words(keys: DataFrame, key_hash: Column) -> DataFrame:
    """(word, marks) of all keys: at most 2^21 rows."""
    return (keys.select(_word(key_hash).alias("word"), _mark(key_hash).alias("mark"))
            .groupBy("word").agg(F.bit_or("mark").alias("marks")))


def maybe_marked(rows: DataFrame, key_hash: Column, words: DataFrame) -> DataFrame:
    """The rows whose key may be among those of ``words``; the filter is small enough to broadcast at any size."""
    filters = words.select(F.col("word").alias("_word"), F.col("marks").alias("_marks"))
    return rows.join(F.broadcast(filters), (_word(key_hash) == F.col("_word"))
                     & (_mark(key_hash).bitwiseAND(F.col("_marks")) != 0), "left_semi")


class HashFilter:
    """The filter inside a worker: ``hash in filter`` for signed 64-bit hashes."""

    def __init__(self, words: pa.Table) -> None:
        marks = np.zeros(2 ** (MARK_BITS - 6), "<i8")
        marks[words["word"].to_numpy()] = words["marks"].to_numpy()
        self.marks = marks.tobytes()

    def __contains__(self, key_hash: int) -> bool:
        place = (key_hash & 0xFFFFFFFFFFFFFFFF) >> (64 - MARK_BITS)
        return bool(self.marks[place >> 3] >> (place & 7) & 1)
