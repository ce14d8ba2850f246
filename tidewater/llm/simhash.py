"""Near duplicates by SimHash fingerprints, found at the anchor points of a covering code.

A fingerprint holds one bit per position: set if it is set in over half the
64-bit hashes of the document's word shingles. Two fingerprints that differ in at
most ``max_bits`` bits differ in at most half as many in one of their 32-bit halves.
The codewords of the perfect [31, 26] Hamming code cover 31 bits of a half with
radius 1: some codeword lies within 1 of the first fingerprint and therefore
within 1 + max_bits // 2 of the second. So each fingerprint is copied to every
codeword (anchor) within that distance, in both halves, and compared only with
the fingerprints at the same anchor.

Equal fingerprints count once. At an anchor, links are reduced to one per
fingerprint before they leave the task, so a crowd of near copies doesn't give all
its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from tidewater.llm.tables import keep_documents, read_table, saved
from tidewater.operators.graph import connected_components

HASH_SEED = 42
CODE_BITS = 31
# Pairs held at a time before they are reduced to one link per fingerprint.
PAIRS_HELD = 1_000_000
# From this many fingerprints at an anchor on, looking up all neighbours of each is cheaper than comparing all.
LOOKUP_FROM = 200_000
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text as a signed integer; 0 if it has no words.

    A-Z are lower-cased, words end at ASCII white space, and a text with fewer
    words than a shingle holds is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    last = ends[shingle_words - 1:].tolist() or [len(line)]
    hashes = b"".join([xxh64_digest(line[a:b], HASH_SEED) for a, b in zip(starts, last, strict=False)])
    columns = np.frombuffer(hashes, np.uint8).reshape(-1, 8) + np.arange(8) * 256
    counts = np.bincount(columns.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
    return int(np.packbits(counts.ravel() * 2 > len(last)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint as a long) of every row."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], [id_col, "fingerprint"])

    rows = docs.select(id_col, F.col(text_col).cast("string"))
    return rows.mapInArrow(of_batches, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, fingerprint bigint")


@cache
def _flips(reach: int) -> np.ndarray:
    """[syndrome, k]: the bit flips that lead from a word with that syndrome to each codeword within ``reach``."""
    by_syndrome: list[set[int]] = [set() for _ in range(CODE_BITS + 1)]
    for size in range(reach + 1):
        for places in combinations(range(1, CODE_BITS + 1), size):
            syndrome = flip = 0
            for place in places:
                syndrome ^= place
                flip |= 1 << (place - 1)
            by_syndrome[syndrome].add(flip)
    most = max(map(len, by_syndrome))
    # A row with fewer codewords repeats its first; repeated rows at an anchor do no harm.
    return np.array([sorted(x) + [min(x)] * (most - len(x)) for x in by_syndrome], np.int64)


def anchors(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(anchor, fingerprint) for every codeword in reach of either half of each fingerprint."""
    flips = _flips(1 + max_bits // 2)
    places = np.arange(1, CODE_BITS + 1)
    found = []
    for half in (0, 1):
        word = (prints.view(np.uint64) >> np.uint64(32 * half)).astype(np.int64) & (2**CODE_BITS - 1)
        syndrome = np.zeros(len(word), np.int64)
        for bit in range(5):
            mask = int(sum(1 << (int(p) - 1) for p in places if p >> bit & 1))
            syndrome |= (np.bitwise_count(word & mask).astype(np.int64) & 1) << bit
        found.append((word[:, None] ^ flips[syndrome]) | half << CODE_BITS)
    at = np.concatenate(found, axis=1)
    return at.ravel(), np.repeat(prints, at.shape[1])


def smallest_linked(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes, the smallest node it reaches over the links."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[left], label[right])
        step = label.copy()
        np.minimum.at(step, label[left], low)
        np.minimum.at(step, label[right], low)
        step = step[step]
        if np.array_equal(step, label):
            return label
        label = step


def _near_rows(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows with equal keys (sorted) and at most ``max_bits`` differing bits."""
    live = np.arange(len(keys))
    shift = 1
    while True:
        live = live[live + shift < len(keys)]
        live = live[keys[live] == keys[live + shift]]
        if not len(live):
            return
        if shift == LOOKUP_FROM:
            break
        near = live[np.bitwise_count(prints[live] ^ prints[live + shift]) <= max_bits]
        yield near, near + shift
        shift += 1
    for key in np.unique(keys[live]):
        first, end = np.searchsorted(keys, [key, key + 1])
        own = prints[first:end]
        for size in range(max_bits + 1):
            for bits in combinations(range(64), size):
                other = own ^ np.array(sum(1 << b for b in bits), np.uint64).view(np.int64)
                at = np.minimum(np.searchsorted(own, other), len(own) - 1)
                hit = np.flatnonzero(own[at] == other)
                yield hit + first, at[hit] + first


def _links(frames: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Rows sorted by (anchor, fingerprint) in; (fingerprint, smallest fingerprint it is linked to there) out."""
    rest = pd.DataFrame({"anchor": np.array([], np.int64), "fingerprint": np.array([], np.int64)})

    def reduced(rows: pd.DataFrame) -> pd.DataFrame:
        keys, prints = rows["anchor"].to_numpy(), rows["fingerprint"].to_numpy()
        label, held, waiting = np.arange(len(rows)), [], 0
        for left, right in _near_rows(keys, prints, max_bits):
            if len(left):
                held.append((left, right))
                waiting += len(left)
            if waiting > PAIRS_HELD:
                held = [(np.arange(len(rows)), label), *held]
                label = smallest_linked(len(rows), *map(np.concatenate, zip(*held, strict=True)))
                held, waiting = [], 0
        if held:
            held = [(np.arange(len(rows)), label), *held]
            label = smallest_linked(len(rows), *map(np.concatenate, zip(*held, strict=True)))
        linked = np.flatnonzero(prints[label] != prints)
        return pd.DataFrame({"fingerprint": prints[linked], "linked": prints[label[linked]]})

    for frame in frames:
        rows = pd.concat([rest, frame], ignore_index=True) if len(rest) else frame
        if not len(rows):
            continue
        whole = int(np.searchsorted(rows["anchor"].to_numpy(), rows["anchor"].iloc[-1]))
        rest = rows.iloc[whole:]
        if whole:
            yield reduced(rows.iloc[:whole])
    if len(rest):
        yield reduced(rest)


def linked_fingerprints(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links between different fingerprints that differ in at most ``max_bits`` bits.

    Not every pair comes out, but whatever is linked, directly or through others,
    stays linked.
    """
    def copy_to_anchors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            at, prints = anchors(frame["fingerprint"].to_numpy(), max_bits)
            yield pd.DataFrame({"anchor": at, "fingerprint": prints})

    copies = distinct.select("fingerprint").mapInPandas(copy_to_anchors, "anchor bigint, fingerprint bigint")
    partitions = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_anchor = copies.repartition(partitions, "anchor").sortWithinPartitions("anchor", "fingerprint")
    return by_anchor.mapInPandas(lambda frames: _links(frames, max_bits), "fingerprint bigint, linked bigint").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint as a long, component_id) of every row.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits, the document itself included. Null and empty texts
    have fingerprint 0 and are linked like any other. Rows without an id get the
    component of their fingerprint.
    """
    prints = saved(fingerprints(docs, shingle_words, id_col, text_col), "simhash-prints")
    first = saved(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "simhash-distinct")
    links = saved(linked_fingerprints(first, max_bits), "simhash-links")
    members = (links.select("fingerprint", F.col("linked").alias("hub"))
               .unionByName(links.select(F.col("linked").alias("fingerprint"), F.col("linked").alias("hub"))))
    roots = connected_components(members, "fingerprint", "hub").select("fingerprint", "component")
    rooted = first.join(roots, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = saved(rooted.join(smallest, "component").select("fingerprint", "component_id"), "simhash-classes")
    return prints.join(classes, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document, that of the smallest id, of each group of near duplicates."""
    classes = near_duplicates(docs, shingle_words, max_bits, id_col, text_col)
    return keep_documents(docs, classes.where(F.col(id_col) == F.col("component_id")), id_col)


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near duplicates among all documents: three-word shingles, at most two differing bits."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
