"""Centroid clustering (k-means) that rescans only the vectors whose nearest centroid may have changed.

A vector stays with its centroid as long as the second nearest one is farther away. The
difference between the two distances shrinks at most by what the centroids have moved
since. So each cluster keeps a heap of its vectors, ordered by the accumulated movement
at which this gap would be used up. In each round only the vectors at the top whose gap
has expired are popped and compared with all centroids again; the others aren't touched.

Vectors are rounded to whole numbers, so distances, sums and means are exact and
the result doesn't depend on how the rows are spread over tasks.

Blocks of vectors stay in place, cached by block. A round writes the heaps, a few bytes a
vector, and what the moved vectors add to or take from the sum of each cluster; only these sums,
one number per cluster and component, reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import read_table, saved

BLOCK_ROWS = 4096
# Components stay below this, so that squared distances fit a 64-bit integer.
LARGEST = 2**27
STATE = "block bigint, expiry binary, members binary, sizes array<int>, change array<bigint>"
Heap = list[tuple[float, int]]


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the usable rows, each component x as the integer floor(scale * x)."""
    parts = F.col(vector_col).cast("array<double>")
    unusable = F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) * scale >= LARGEST))
    return (vectors.where((F.size(parts) == dimensions) & ~unusable)
            .select(F.col(id_col).alias("id"), F.transform(parts, lambda x: F.floor(x * scale)).alias("vector")))


def first_centroids(rows: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose seeded id has the smallest SHA-256; rows without an id come last."""
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    chosen = rows.orderBy(rank.asc_nulls_last(), "vector").limit(clusters).collect()
    return np.array([row.vector for row in chosen], np.int64)


def in_blocks(rows: DataFrame, dimensions: int) -> DataFrame:
    """(block, ids, vectors): up to 4,096 vectors a row, the components as 32-bit integers."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                vectors = part.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays([0, part.num_rows], part.column(0)), pa.array([vectors.tobytes()])],
                    ["ids", "vectors"])

    id_type = rows.schema["id"].dataType.simpleString()
    packed = rows.mapInArrow(pack, f"ids array<{id_type}>, vectors binary")
    return packed.withColumn("block", F.monotonically_increasing_id())


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each vector (row) to each centroid (column)."""
    return np.stack([((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1)


def expiries(squares: np.ndarray, nearest: np.ndarray, moved: np.ndarray) -> np.ndarray:
    """The accumulated movement of its cluster at which each vector must be compared again.

    It is set a little too early, by more than floating-point numbers can be off.
    """
    if squares.shape[1] == 1:
        return np.full(len(squares), np.inf)
    near, second = np.sqrt(np.partition(squares, 1, axis=1)[:, :2].astype(float)).T
    return moved[nearest] + (second - near) - 1e-12 * (second + near + moved[nearest]) - 1e-9


def reassign(vectors: np.ndarray, heaps: list[Heap], centroids: np.ndarray, moved: np.ndarray) -> np.ndarray:
    """Pop the expired vectors, push each to the heap of its nearest centroid, return the change of all sums.

    The last heap holds vectors that have no cluster yet. A row of the result is what a
    cluster gains: the sum of its new vectors less its lost ones, then their number.
    """
    expired = []
    for cluster, heap in enumerate(heaps):
        while heap and heap[0][0] <= moved[cluster]:
            expired.append((cluster, heappop(heap)[1]))
    change = np.zeros((len(heaps), vectors.shape[1] + 1), np.int64)
    if expired:
        before, members = np.array(expired).T
        found = vectors[members].astype(np.int64)
        squares = squared_distances(found, centroids)
        nearest = squares.argmin(axis=1)
        until = expiries(squares, nearest, moved)
        for cluster, entry in zip(nearest.tolist(), zip(until.tolist(), members.tolist(), strict=True), strict=True):
            heappush(heaps[cluster], entry)
        counted = np.column_stack([found, np.ones(len(found), np.int64)])
        np.add.at(change, nearest, counted)
        np.subtract.at(change, before, counted)
    return change


def advance(blocks: DataFrame, heaps: DataFrame, centroids: np.ndarray, moved: np.ndarray) -> DataFrame:
    """The heaps of every block after one assignment."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed, expiry, members, sizes in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                vectors = np.frombuffer(packed, np.int32).reshape(-1, centroids.shape[1])
                entries = list(zip(np.frombuffer(expiry).tolist(), np.frombuffer(members, np.int32).tolist(), strict=True))
                ends = np.cumsum(sizes).tolist()
                own = [entries[end - size:end] for size, end in zip(sizes, ends, strict=True)]
                change = reassign(vectors, own, centroids, moved)
                entries = [entry for heap in own for entry in heap]
                yield pa.RecordBatch.from_pylist([{
                    "block": block, "expiry": np.array([x for x, _ in entries], float).tobytes(),
                    "members": np.array([x for _, x in entries], np.int32).tobytes(),
                    "sizes": [len(heap) for heap in own], "change": change.ravel().tolist()}], schema)

    schema = pa.schema([("block", pa.int64()), ("expiry", pa.binary()), ("members", pa.binary()),
                        ("sizes", pa.list_(pa.int32())), ("change", pa.list_(pa.int64()))])
    rows = blocks.join(heaps, "block").select("block", "vectors", "expiry", "members", "sizes")
    return saved(rows.mapInArrow(of_batches, STATE), "centroid-heaps")


def without_cluster(blocks: DataFrame, clusters: int) -> DataFrame:
    """Heaps before the first round: every vector has expired and belongs to no cluster."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                heap = [(-np.inf, k) for k in range(n)]
                heapify(heap)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), pa.array([np.array([x for x, _ in heap]).tobytes()]),
                     pa.array([np.array([x for _, x in heap], np.int32).tobytes()]),
                     pa.array([[0] * clusters + [n]], pa.list_(pa.int32())), pa.array([[]], pa.list_(pa.int64()))],
                    ["block", "expiry", "members", "sizes", "change"])

    return blocks.select("block", F.size("ids").alias("n")).mapInArrow(of_batches, STATE)


def total_change(heaps: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """The change of every cluster's sum and count over all blocks."""
    total = np.zeros(shape[0] * shape[1], np.int64)
    for row in heaps.select(F.posexplode("change")).groupBy("pos").agg(F.sum("col").alias("n")).collect():
        total[row.pos] = row.n
    return total.reshape(shape)


def assigned(blocks: DataFrame, heaps: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(id, cluster, distance) of every vector, as its heap says."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for k, (packed, members, sizes) in enumerate(zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True)):
                vectors = np.frombuffer(packed, np.int32).reshape(-1, centroids.shape[1])
                cluster = np.empty(len(vectors), np.int32)
                cluster[np.frombuffer(members, np.int32)] = np.repeat(np.arange(len(sizes)), sizes)
                distance = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([ids.slice(k, 1).flatten(), pa.array(cluster), pa.array(distance)],
                                                 ["id", "cluster", "distance"])

    id_type = blocks.schema["ids"].dataType.elementType.simpleString()
    rows = blocks.join(heaps, "block").select("ids", "vectors", "members", "sizes")
    return rows.mapInArrow(of_batches, f"id {id_type}, cluster int, distance bigint")


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024,
                    seed: int = 3, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """(id, cluster, distance) of every usable vector, and the final centroids.

    A vector is usable if it has ``dimensions`` components, all of them finite numbers
    below 2^27 / ``scale`` in size; other rows are left out. The first centroids are the
    vectors whose seeded ids have the smallest hashes; each round assigns all vectors to the nearest
    centroid (the smaller number if two are as near), then moves each centroid that has vectors to the
    rounded-down mean of them. Rows that repeat, and rows without an id, count each.
    With fewer vectors than ``clusters`` each starts a cluster; without any there is no centroid and no row.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, dimensions, scale, id_col, vector_col)
    centroids = first_centroids(rows, clusters, seed)
    if not len(centroids):
        return rows.select(F.col("id").alias(id_col), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = saved(in_blocks(rows, dimensions), "centroid-vectors").repartition(partitions, "block").persist()
    heaps = without_cluster(blocks, len(centroids))
    sums = np.zeros((len(centroids) + 1, dimensions + 1), np.int64)
    moved = np.zeros(len(centroids) + 1)
    for _ in range(rounds):
        heaps = advance(blocks, heaps, centroids, moved)
        sums += total_change(heaps, sums.shape)
        filled = np.flatnonzero(sums[:-1, -1])
        means = centroids.copy()
        means[filled] = sums[filled, :-1] // sums[filled, -1:]
        steps = np.sqrt(((means - centroids) ** 2).sum(axis=1).astype(float))
        centroids = means
        if not steps.any():
            break
        others = [np.delete(steps, k).max(initial=0.0) for k in range(len(steps))]
        moved[:-1] += steps + others
    else:
        heaps = advance(blocks, heaps, centroids, moved)
    result = saved(assigned(blocks, heaps, centroids), "centroid-clusters")
    blocks.unpersist()
    return result.withColumnRenamed("id", id_col), centroids


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its cluster, its squared distance, the inertia and a digest of the centroid."""
    rows, centroids = cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    found = {row.cluster: int(row.n) for row in
             rows.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("n")).collect()}
    about = [(k, found.get(k, 0), sum(found.values()), sha256(",".join(map(str, centroid)).encode()).hexdigest())
             for k, centroid in enumerate(centroids.tolist())]
    clusters = spark.createDataFrame(about, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return rows.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia",
                                                             "inertia", "centroid_sha256")
