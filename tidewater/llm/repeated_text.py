"""Removing long passages that occur more than once, within a document or across documents.

Every string of ``length`` bytes is settled next to its copies, wherever they are:

1. Each string of that length names an anchor, the 128-byte part of it with the
   smallest hash. Copies name the same anchor. Neighbouring strings mostly share theirs,
   so a document gives few anchors, each with the stretch of text that its strings cover.
2. Stretches that are equal as a whole are repeated as a whole; their hashes show it.
3. Where different stretches share an anchor, one copy of each goes into a
   run-length index, whose matching statistics mark the strings that occur again.
   An anchor in more stretches than an index should hold (a passage that a large part
   of the corpus quotes) is settled string by string instead, where equal strings meet
   by their hashes and are counted before the shuffle.

Stretches go to tasks by anchor, so no task needs the whole text, and equal copies
count once before anything is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tidewater.llm.run_index import RunIndex
from tidewater.llm.tables import read_table, saved

ANCHOR_BYTES = 128  # a power of two
PIECE_BYTES = 1 << 17
PLACE_BITS = 18
MIX = np.uint64(0x9E3779B97F4A7C15)
# Different stretches of one anchor that an index takes, and the text at which it is built.
INDEXED_STRETCHES = 30_000
INDEX_BYTES = 2_000_000
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))


def part_hashes(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the 128 bytes from each position on."""
    hashes = (text.astype(np.uint64) + np.uint64(1)) * MIX
    width = 1
    while width < ANCHOR_BYTES:
        hashes = hashes[:-width] * (MIX + np.uint64(2 * width)) + (hashes[width:] ^ (hashes[width:] >> np.uint64(29)))
        width *= 2
    hashes = (hashes ^ (hashes >> np.uint64(32))) * MIX
    return hashes ^ (hashes >> np.uint64(29))


def stretches(pieces: list[bytes], length: int) -> Iterator[tuple[int, int, int, int]]:
    """(piece, start, stop, anchor hash) of the stretches of some pieces of text.

    A stretch spans all strings of ``length`` bytes that name one anchor; every string
    of a piece lies in exactly one stretch.
    """
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    ends = np.cumsum(sizes)
    text = np.frombuffer(b"".join(pieces), np.uint8)
    if len(text) < length:
        return
    hashes = part_hashes(text)
    # The smallest hash of each string; the place in the low bits names the first such part.
    least = (hashes & ~np.uint64(2**PLACE_BITS - 1)) | np.arange(len(hashes), dtype=np.uint64)
    width, wanted = 1, length - ANCHOR_BYTES + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    piece_of = np.repeat(np.arange(len(pieces)), sizes)[:len(least)]
    starts = np.flatnonzero(np.arange(len(least)) + length <= ends[piece_of])
    if not len(starts):
        return
    places = (least[starts] & np.uint64(2**PLACE_BITS - 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
    last = np.concatenate([first[1:], [len(starts)]]) - 1
    own = piece_of[starts[first]]
    offset = (ends - sizes)[own]
    yield from zip(own.tolist(), (starts[first] - offset).tolist(), (starts[last] + length - offset).tolist(),
                   hashes[places[first]].view(np.int64).tolist(), strict=True)


def cut_pieces(text: bytes, length: int) -> Iterator[tuple[int, bytes]]:
    """(offset, piece): pieces of limited size that together hold every string of ``length`` bytes once."""
    for start in range(0, max(len(text) - length + 1, 0), PIECE_BYTES):
        yield start, text[start:start + PIECE_BYTES + length - 1]


def find_stretches(docs: DataFrame, length: int) -> DataFrame:
    """(anchor, content, doc, start, stop): the stretches of all texts; ``content`` is a hash of the stretch."""
    def of_group(group: list[tuple[object, int, bytes]]) -> pa.RecordBatch:
        rows = [(anchor, xxh3_64_intdigest(group[k][2][a:b]) - 2**63, group[k][0], group[k][1] + a, group[k][1] + b)
                for k, a, b, anchor in stretches([piece for _, _, piece in group], length)]
        columns = list(zip(*rows, strict=True)) or [()] * 5
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                          ["anchor", "content", "doc", "start", "stop"])

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, size = [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for offset, piece in cut_pieces(text.as_py(), length):
                    if size + len(piece) > 2**PLACE_BITS and group:
                        yield of_group(group)
                        group, size = [], 0
                    group.append((doc, offset, piece))
                    size += len(piece)
        if group:
            yield of_group(group)

    return docs.mapInArrow(of_batches, "anchor bigint, content bigint, doc bigint, start bigint, stop bigint")


def repeated_strings(texts: list[bytes], length: int) -> list[list[dict[str, int]]]:
    """For each text the spans covered by strings of ``length`` bytes that occur again in any of the texts."""
    index = RunIndex.build(np.frombuffer(b"\xff".join(texts), np.uint8))
    repeated = index.longest_matches() >= length
    found, at = [], 0
    for text in texts:
        marks = np.zeros(len(text) - length + 3, np.int8)
        marks[1:-1] = repeated[at:at + len(text) - length + 1]
        edges = np.flatnonzero(np.diff(marks)).reshape(-1, 2)
        found.append([{"start": a, "stop": b + length - 1} for a, b in edges.tolist()])
        at += len(text) + 1
    return found


def compare_stretches(texts: DataFrame, length: int) -> DataFrame:
    """(anchor, content, spans): repeated strings among the different stretches of each anchor."""
    def solved(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        spans = repeated_strings([text for _, _, text in rows], length)
        return pa.RecordBatch.from_arrays([pa.array([row[0] for row in rows], pa.int64()),
                                           pa.array([row[1] for row in rows], pa.int64()), pa.array(spans, SPANS)],
                                          ["anchor", "content", "spans"])

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if size > INDEX_BYTES and row[0] != rows[-1][0]:
                    yield solved(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[2])
        if rows:
            yield solved(rows)

    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = texts.select("anchor", "content", "bytes").repartition(partitions, "anchor").sortWithinPartitions("anchor")
    return ordered.mapInArrow(of_batches, "anchor bigint, content bigint, spans array<struct<start: int, stop: int>>")


def count_strings(texts: DataFrame, length: int) -> DataFrame:
    """The same as :func:`compare_stretches`, by counting the hash of every single string."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, content, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                n = len(text) - length + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([anchor] * n, pa.int64()), pa.array([content] * n, pa.int64()), pa.array(range(n), pa.int32()),
                     pa.array([xxh3_128_digest(text[k:k + length]) for k in range(n)], pa.binary())],
                    ["anchor", "content", "at", "string"])

    strings = saved(texts.select("anchor", "content", "bytes").mapInArrow(
        of_batches, "anchor bigint, content bigint, at int, string binary"), "repeats-strings")
    often = saved(strings.groupBy("string").count().where("count > 1").select("string"), "repeats-often")
    span = F.struct(F.col("at").alias("start"), (F.col("at") + length).alias("stop"))
    return strings.join(often, "string").groupBy("anchor", "content").agg(F.collect_list(span).alias("spans"))


def repeated_spans(docs: DataFrame, length: int = 400, indexed_stretches: int = INDEXED_STRETCHES) -> DataFrame:
    """(doc, spans) of the documents that share a string of ``length`` bytes with another place.

    ``docs`` holds (doc bigint, text binary). Spans may touch or overlap.
    """
    if length < 2 * ANCHOR_BYTES:
        raise ValueError(f"length must be at least {2 * ANCHOR_BYTES} bytes")
    found = saved(find_stretches(docs, length), "repeats-stretches")
    one = F.min(F.struct("doc", "start", "stop")).alias("one")
    contents = found.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("copies"), one)
    anchors = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("different"), F.sum("copies").alias("places"))
    shared = saved(anchors.where("places > 1").drop("places"), "repeats-anchors")
    contents = saved(contents.join(shared, "anchor").select("anchor", "content", "copies", "different", "one.*"),
                     "repeats-contents")

    mixed = contents.where("different > 1")
    texts = saved(mixed.join(docs.withColumnRenamed("doc", "_doc"), F.col("doc") == F.col("_doc"))
                  .select("anchor", "content", "different",
                          F.expr("substring(text, cast(start + 1 as int), cast(stop - start as int))").alias("bytes")),
                  "repeats-texts")
    few = F.col("different") <= indexed_stretches
    marked = compare_stretches(texts.where(few), length)
    if not texts.where(~few).isEmpty():
        marked = marked.unionByName(count_strings(texts.where(~few), length))
    whole = F.array(F.struct(F.lit(0).alias("start"), (F.col("stop") - F.col("start")).cast("int").alias("stop")))
    equal = contents.where("copies > 1").select("anchor", "content", whole.alias("spans"))
    spans = saved(marked.where(F.size("spans") > 0).unionByName(equal), "repeats-spans")
    return (found.join(spans, ["anchor", "content"])
            .select("doc", F.transform("spans", lambda x: F.struct((x["start"] + F.col("start")).alias("start"),
                                                                   (x["stop"] + F.col("start")).alias("stop"))).alias("s"))
            .groupBy("doc").agg(F.flatten(F.collect_list("s")).alias("spans")))


def merged(spans: list[dict[str, int]] | None) -> list[tuple[int, int]]:
    """Spans in order, those that touch or overlap as one."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted((x["start"], x["stop"]) for x in spans or ()):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], stop)
        else:
            out.append((start, stop))
    return out


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text",
                   indexed_stretches: int = INDEXED_STRETCHES) -> DataFrame:
    """(id, n_bytes, spans, kept) of every row: the removed spans of its UTF-8 bytes and the bytes that are left.

    Each byte goes that lies in a string of ``length`` bytes which also starts
    somewhere else, in the same document or another; both places lose it. Null counts as
    empty. Ids are whole numbers, one per document: rows that repeat an id must repeat
    its text, and rows without an id stay whole.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, kept, sizes = [], [], []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                own = merged(spans)
                edges = [0, *(x for span in own for x in span), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                found.append([{"start": a, "stop": b} for a, b in own])
                sizes.append(len(text))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, SPANS),
                                              pa.array(kept, pa.binary())], [id_col, "n_bytes", "spans", "kept"])

    spans = repeated_spans(rows, length, indexed_stretches).withColumnRenamed("doc", "_doc")
    return (rows.join(spans, F.col("doc") == F.col("_doc"), "left").select("doc", "text", "spans")
            .mapInArrow(cut, f"`{id_col}` bigint, n_bytes bigint, spans array<struct<start: int, stop: int>>, kept binary"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of 400 bytes that occur elsewhere are gone."""
    cut = remove_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["stop"] - x["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
