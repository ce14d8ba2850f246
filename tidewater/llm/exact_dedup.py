"""Exact duplicates: documents grouped by a 128-bit hash of their text, bytes compared inside each group.

Only DataFrame functions run. The aggregation per hash carries the smallest and
the largest text of the group; they are equal exactly if all texts are, so a
group is compared byte by byte while Spark still combines copies before the
shuffle, however many there are. Groups in which different texts share a hash
are grouped again by hash and text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import read_table, saved, unused_name


def text_hash(text: Column) -> Column:
    return F.unhex(F.md5(text))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                content_hash: Callable[[Column], Column] = text_hash) -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``keep_id`` is the smallest (or, with ``keep="largest"``, the largest) id among
    the documents with the same text. A null text counts as empty. Rows that
    repeat an id and its text all carry the same decision. A row without an id
    never becomes ``keep_id`` while another row of its group has one.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    preferred = F.min if keep == "smallest" else F.max
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("_id"), text.alias("_text")).withColumn("_hash", content_hash(F.col("_text")))
    summary = [preferred("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    groups = saved(rows.groupBy("_hash")
                   .agg(*summary, (F.min("_text") != F.max("_text")).alias("_mixed")), "copy-groups")
    marked = rows.select("_id", "_hash", "_text", F.sha2("_text", 256).alias("text_sha256"))
    result = marked.drop("_text").join(groups.where(~F.col("_mixed")).drop("_mixed"), "_hash")
    mixed = groups.where("_mixed").select("_hash")
    if not mixed.isEmpty():
        collided = marked.join(mixed, "_hash", "left_semi")
        by_text = collided.groupBy("_hash", "_text").agg(*summary)
        result = result.unionByName(collided.join(by_text, ["_hash", "_text"]).drop("_text"))
    return result.select(F.col("_id").alias(id_col), "keep_id", "group_size",
                         F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """``docs`` with one document of each group of equal texts.

    Repeated rows come out once; different texts under one id all stay. A row without an
    id stays only if no equal text has one.
    """
    kept = mark_copies(docs, id_col, text_col, keep).where("kept")
    digest = unused_name(docs, "text_sha256")
    rows = docs.withColumn(digest, F.sha2(F.coalesce(text_col, F.lit("")), 256))

    def chosen(side: DataFrame, decisions: DataFrame, keys: list[str]) -> DataFrame:
        decisions = decisions.select(F.col(id_col).alias("_kept_id"), F.col("text_sha256").alias("_kept_text"))
        same = side[digest] == decisions["_kept_text"]
        if id_col in keys:
            same = (side[id_col] == decisions["_kept_id"]) & same
        return side.join(decisions, same, "left_semi").dropDuplicates(keys)

    named, unnamed = F.col(id_col).isNotNull(), F.col(id_col).isNull()
    return (chosen(rows.where(named), kept.where(named), [id_col, digest])
            .unionByName(chosen(rows.where(unnamed), kept.where(unnamed), [digest])).drop(digest))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents; of equal texts the document with the largest id stays."""
    return mark_copies(read_table(spark, tables_dir, "documents"), keep="largest")


EXACT_COPIES_SQL = """
WITH texts AS (SELECT doc_id, coalesce(text, '') AS body FROM documents)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(body) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY body)
"""
