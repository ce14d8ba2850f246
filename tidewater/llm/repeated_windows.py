"""Removing word sequences that already occurred, found with a filter of repeated parts and an exact second pass.

A window is a run of consecutive words of one document. The first place of each window
stays; where its words start again, they go.

1. A window can't occur more often than a part of it. Each window names its part with the
   smallest hash, which most of its neighbours share. These parts are counted by hash, and
   a sketch keeps those that occur more than once. It never misses one, so a
   window that occurs twice is always estimated as repeated.
2. A second pass takes only windows that are estimated as repeated. Runs of them are cut at places
   that depend on the words alone, so copies give equal stretches of text. Of equal
   stretches the first stands for all.
3. A sketch of the parts of these different stretches shows which of their windows may also
   occur in another one. Only those are compared one by one.

The sketch grows with the number of repeated parts, so the share of windows that reach the
second pass without need stays the same in a larger corpus. From 2^27 repeated parts on it stays at
256 MB; then more windows reach the second pass, which settles them exactly.
The second pass compares stretches before windows and adds up inside tasks first, so a passage may have any
number of copies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest
from zstandard import ZstdCompressor, ZstdDecompressor

from tidewater.llm.tables import read_table, saved

# Parts are counted by this many bits of their hash. The sketch has 16 to 32 bits for each repeated part, in segments
# of 2^20 bits. The first bits of a part name its segment, and it sets five bits there. A part that is held by mistake
# costs a stretch of some 25 words, so few may be.
PART_BITS, SEGMENT_BITS, MOST_SEGMENT_BITS = 40, 20, 11
GROUP_BYTES = 1 << 21
CUT = np.uint64(63)  # a stretch ends at about every 64th window
REST_OF_WORD = re.compile(rb"\S*\s*")
MIX = np.uint64(0x9E3779B97F4A7C15)
STEP = 0xD1342543DE82EF95  # odd, so it has an inverse among 64-bit integers
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LETTERS = np.random.default_rng(11).integers(1, 2**63, 256).astype(np.uint64)
LETTERS[IS_SPACE] = 0


def powers(base: int, n: int) -> np.ndarray:
    """base^0, base^1, ... modulo 2^64."""
    found = np.ones(1, np.uint64)
    while len(found) < n:
        found = np.concatenate([found, found * np.uint64(pow(base, len(found), 2**64))])
    return found[:n]


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * MIX
    return hashes ^ (hashes >> np.uint64(29))


@dataclass
class Words:
    """The words of some pieces of text and, for each window of them, the part that it names."""

    piece: np.ndarray  # of each word
    starts: np.ndarray
    stops: np.ndarray
    inside: np.ndarray  # whether the window that starts at a word lies in one piece
    part: np.ndarray  # the place of the part that it names
    hashes: np.ndarray  # of the part that starts at each word

    @classmethod
    def of(cls, pieces: list[bytes], length: int) -> Words | None:
        """None if no piece has ``length`` words."""
        text = b"\n".join(pieces) + b"\n"
        codes = np.frombuffer(text, np.uint8)
        edges = np.flatnonzero(np.diff(IS_SPACE[codes], prepend=True))
        starts, stops = edges[::2], edges[1::2]
        if len(starts) < length:
            return None
        letters = LETTERS[codes] * powers(STEP, len(codes))
        words = mixed(np.add.reduceat(letters, starts) * powers(pow(STEP, -1, 2**64), len(codes))[starts])
        size = length // 2
        hashes = np.zeros(len(words) - size + 1, np.uint64)
        for k in range(size):
            hashes = hashes * MIX + words[k:k + len(hashes)]
        hashes = mixed(hashes)
        # The place in the low bits names the first of equal parts.
        low = np.uint64(2**22 - 1)
        least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        width, wanted = 1, length - size + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        piece = np.searchsorted(np.cumsum([len(piece) + 1 for piece in pieces]), starts, side="right")
        inside = piece[:len(least)] == piece[length - 1:]
        return cls(piece, starts, stops, inside, (least & low).astype(np.int64), hashes)


def named_parts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The places of the parts that windows name, and what they are counted by."""
    places = np.unique(words.part[words.inside])
    # Named parts have small hashes; mixed again, they spread evenly over the segments of the sketch.
    return places, mixed(words.hashes[places]) >> np.uint64(64 - PART_BITS)


def sketch_places(parts: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The segment of each part and, in five rows, its bits there."""
    segment = (parts >> np.uint64(PART_BITS - segments.bit_length() + 1)).astype(np.int64)
    spread = mixed(parts * MIX)
    first, step = spread >> np.uint64(32), spread | np.uint64(1)
    return segment, np.stack([(first + np.uint64(k) * step) & np.uint64(2**SEGMENT_BITS - 1)
                              for k in range(5)]).astype(np.int64)


def in_sketch(sketch: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Whether the sketch holds each part; it may hold a few more than were put in."""
    segment, bits = sketch_places(parts, len(sketch) >> (SEGMENT_BITS - 3))
    bits += segment << SEGMENT_BITS
    return ((sketch[bits >> 3] >> (7 - (bits & 7)).astype(np.uint8)) & 1).all(axis=0)


def cut_pieces(text: bytes, length: int) -> Iterator[tuple[int, bytes]]:
    """(first word, piece): pieces of limited size that together hold every window of ``length`` words once."""
    following = re.compile(rb"(?:\S+\s*){0,%d}" % (length - 1))
    start = word = 0
    while len(text) - start > GROUP_BYTES:
        stop = REST_OF_WORD.match(text, start + GROUP_BYTES).end()
        yield word, text[start:following.match(text, stop).end()]
        word += len(text[start:stop].split())
        start = stop
    yield word, text[start:]


def groups(texts: pa.Array, length: int) -> Iterator[tuple[list[tuple[int, int]], list[bytes]]]:
    """Pieces of texts in groups of limited size: (row, first word) of each, and the pieces."""
    origins, pieces, size = [], [], 0
    for row, text in enumerate(texts):
        for word, piece in cut_pieces(text.as_py(), length):
            if pieces and size + len(piece) > GROUP_BYTES:
                yield origins, pieces
                origins, pieces, size = [], [], 0
            origins.append((row, word))
            pieces.append(piece)
            size += len(piece)
    if pieces:
        yield origins, pieces


def repeated_parts(texts: DataFrame, length: int) -> DataFrame:
    """(part) of every part that windows name in more than one place."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, pieces in groups(batch.column(0), length):
                words = Words.of(pieces, length)
                if words is not None:
                    yield pa.RecordBatch.from_arrays([pa.array(named_parts(words)[1].astype(np.int64))], ["part"])

    named = texts.mapInArrow(name, "part bigint")
    return named.groupBy("part").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("part")


def merged_sketch(texts: DataFrame, length: int) -> np.ndarray:
    """The bits of a sketch that holds every repeated part of all texts."""
    parts = saved(repeated_parts(texts, length), "windows-parts", "zstd")
    segment_bits = min(max((16 * parts.count() - 1).bit_length() - SEGMENT_BITS, 0), MOST_SEGMENT_BITS)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def filled() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([own], pa.int32()), pa.array([np.packbits(held).tobytes()])],
                                              ["segment", "bits"])

        own, held = None, np.zeros(0, bool)
        for batch in batches:
            segments, bits = sketch_places(batch.column(0).to_numpy().astype(np.uint64), 1 << segment_bits)
            for segment in np.unique(segments).tolist():
                if segment != own:
                    if own is not None:
                        yield filled()
                    own, held = segment, np.zeros(2**SEGMENT_BITS, bool)
                held[bits[:, segments == segment]] = True
        if own is not None:
            yield filled()

    by_segment = parts.repartition(F.shiftright("part", PART_BITS - segment_bits)).sortWithinPartitions("part")
    sketch = np.zeros((1 << segment_bits, 2**SEGMENT_BITS // 8), np.uint8)
    for row in by_segment.mapInArrow(fill, "segment int, bits binary").collect():
        sketch[row.segment] = np.frombuffer(row.bits, np.uint8)
    return sketch.ravel()


def repeated_stretches(docs: DataFrame, length: int) -> DataFrame:
    """(doc, place, n, words): stretches of ``n`` windows that the sketch estimates as repeated.

    ``docs`` holds (doc, place, text), ``place`` being that of the first word.
    """
    sketch = docs.sparkSession.sparkContext.broadcast(merged_sketch(docs.select("text"), length))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column(1).to_pylist()
            for origins, pieces in groups(batch.column(2), length):
                words = Words.of(pieces, length)
                if words is None:
                    continue
                places_named, parts = named_parts(words)
                repeated = np.zeros(len(words.hashes), bool)
                repeated[places_named] = in_sketch(sketch.value, parts)
                chosen = np.flatnonzero(words.inside & repeated[words.part])
                if not len(chosen):
                    continue
                piece = words.piece[chosen]
                new = (np.diff(chosen, prepend=-2) != 1) | (np.diff(piece, prepend=-1) != 0) | (words.hashes[chosen] & CUT == 0)
                heads = np.flatnonzero(new)
                sizes = np.diff(heads, append=len(chosen))
                heads = chosen[heads]
                text = b"\n".join(pieces)
                spans = zip(words.starts[heads].tolist(), words.stops[heads + sizes + length - 2].tolist(), strict=True)
                own = words.piece[heads]
                rows = np.array([row for row, _ in origins])[own]
                before = np.array([word for _, word in origins]) - np.searchsorted(words.piece, np.arange(len(pieces)))
                place = np.array(places, np.int64)[rows] + before[own] + heads
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(place), pa.array(sizes, pa.int32()),
                     pa.array([b" ".join(text[a:b].split()) for a, b in spans], pa.binary())], ["doc", "place", "n", "words"])

    doc_type = docs.schema["doc"].dataType.simpleString()
    return docs.select("doc", "place", "text").mapInArrow(find, f"doc {doc_type}, place bigint, n int, words binary")


def window_hashes(stretches: DataFrame, length: int) -> DataFrame:
    """(window, doc, place): a 128-bit hash of the words of every window."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, sizes = [], []
            for words in batch.column(2).to_pylist():
                spaces = np.flatnonzero(np.frombuffer(words, np.uint8) == 32).tolist()
                starts, stops = [0, *(k + 1 for k in spaces)], [*spaces, len(words)]
                sizes.append(len(starts) - length + 1)
                hashes += [xxh3_128_digest(words[a:b]) for a, b in zip(starts, stops[length - 1:], strict=False)]
            rows = np.repeat(np.arange(len(sizes)), sizes)
            offsets = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes, pa.binary()), batch.column(0).take(pa.array(rows)),
                 pa.array(batch.column(1).to_numpy()[rows] + offsets, pa.int64())], ["window", "doc", "place"])

    doc_type = stretches.schema["doc"].dataType.simpleString()
    return stretches.select("doc", "place", "words").mapInArrow(split, f"window binary, doc {doc_type}, place bigint")


def repeats_of(docs: DataFrame, length: int) -> DataFrame:
    """(doc, tag, marks) of documents with stretches.

    Each mark (step, start, n) says of ``n`` windows whether they occur earlier, as far as
    known after that step; later steps correct earlier ones:
    0: they do, if the sketch is right; 1: not in an equal stretch; 2: they may, in a different one; 3: they don't.
    """
    found = saved(repeated_stretches(docs, length), "windows-stretches", "zstd")
    different = saved(found.groupBy("words").agg(F.min(F.struct("doc", "place", "n")).alias("first"))
                      .select("first.*", "words"), "windows-different", "zstd")
    unclear = saved(repeated_stretches(different.select("doc", "place", F.col("words").alias("text")), length),
                    "windows-unclear", "zstd")
    firsts = window_hashes(unclear, length).groupBy("window").agg(F.min(F.struct("doc", "place")).alias("first"))
    steps = [found, different, unclear, firsts.select("first.*", F.lit(1).alias("n"))]
    marks = reduce(DataFrame.unionByName, [rows.select("doc", "place", "n", F.lit(step).cast("byte").alias("step"))
                                           for step, rows in enumerate(steps)])
    start = F.col("place").bitwiseAND(F.lit(2**32 - 1)).cast("int").alias("start")
    return (marks.groupBy("doc", F.shiftright("place", 32).cast("int").alias("tag"))
            .agg(F.collect_list(F.struct("step", start, "n")).alias("marks")))


def covered(marks: list[dict[str, int]], length: int) -> list[tuple[int, int]]:
    """Spans of words that repeated windows cover, from the marks of one document."""
    late = np.zeros(max(mark["start"] + mark["n"] for mark in marks), bool)
    for step, start, n in sorted((mark["step"], mark["start"], mark["n"]) for mark in marks):
        late[start:start + n] = step in (0, 2)
    places = np.flatnonzero(late)
    if not len(places):
        return []
    breaks = np.flatnonzero(np.diff(places) > length)
    return list(zip(places[np.concatenate([[0], breaks + 1])].tolist(),
                    (places[np.append(breaks, len(places) - 1)] + length).tolist(), strict=True))


def remove_windows(docs: DataFrame, length: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, spans, kept) of every row: the removed spans of its words, and the other words joined by spaces.

    Words are separated by ASCII white space. Each word goes that lies in a window of
    ``length`` words which also starts earlier: in a document with a smaller id, or before
    it in the same document. Null counts as empty. Rows without an id come before
    all others. Different texts with one id are told apart by a hash, which also says
    which of them comes first; rows that repeat an id and its text count as one document.
    """
    if length < 2:
        raise ValueError("length must be at least 2 words")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc"), text.cast("binary").alias("text"), F.hash(text).alias("tag"))
    placed = rows.select("doc", F.shiftleft(F.col("tag").cast("long"), 32).alias("place"), "text")
    marks = repeats_of(placed, length).select(F.col("doc").alias("_doc"), F.col("tag").alias("_tag"), "marks")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shrink = ZstdCompressor().compress
        for batch in batches:
            packed = pa.array([shrink(text.as_py()) for text in batch.column(2)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), packed], ["doc", "tag", "packed"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = ZstdDecompressor().decompress
        for batch in batches:
            sizes, spans, kept = [], [], []
            for packed, own in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
                words = unpack(packed.as_py()).split()
                gone = covered(own, length) if own else []
                edges = [0, *(x for span in gone for x in span), len(words)]
                sizes.append(len(words))
                spans.append([{"start": a, "stop": b} for a, b in gone])
                kept.append(b" ".join([word for a, b in zip(edges[::2], edges[1::2], strict=True) for word in words[a:b]])
                            if gone else b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
                 pa.array(kept, pa.binary()).cast(pa.string())], [id_col, "n_words", "spans", "kept"])

    same = F.col("doc").eqNullSafe(F.col("_doc")) & (F.col("tag") == F.col("_tag"))
    id_type = docs.schema[id_col].dataType.simpleString()
    # The texts go to their marks in a compressed form; they are most of what this join moves.
    packed = rows.select("doc", "tag", "text").mapInArrow(pack, f"doc {id_type}, tag int, packed binary")
    schema = f"`{id_col}` {id_type}, n_words bigint, spans array<struct<start: int, stop: int>>, kept string"
    return packed.join(marks, same, "left").select("doc", "packed", "marks").mapInArrow(cut, schema)


def documents_without_repeated_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once sequences of 20 words that occurred before are gone."""
    cut = remove_windows(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["stop"] - x["start"])
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
