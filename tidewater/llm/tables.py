"""Shared steps of the text operators: reading tables, saving intermediate results, keeping documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import fresh_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, purpose: str, codec: str = "snappy") -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint folder and read it back.

    This computes a costly result once and cuts its lineage: a lost executor
    repeats only the tasks of later steps. Joins on the result get their own
    exchange on both sides, so adaptive execution can split a hot key.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, stem: str) -> str:
    """``stem``, lengthened until no column of ``df`` has that name."""
    taken = {name.lower() for name in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def with_ids(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with an id of 2^62 or more, made from the text, where a row has none; equal texts get equal ids."""
    own = F.shiftrightunsigned(F.xxhash64(F.coalesce(text_col, F.lit(""))), 2) + F.lit(2**62)
    return docs.withColumn(id_col, F.coalesce(id_col, own))


def keep_documents(docs: DataFrame, kept: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is in ``kept``, with all their columns.

    A row without an id can't be named by a decision, so it stays.
    """
    chosen = kept.select(F.col(id_col).alias("_kept_id"))
    named = docs.where(F.col(id_col).isNotNull())
    return (named.join(chosen, named[id_col] == chosen["_kept_id"], "left_semi")
            .unionByName(docs.where(F.col(id_col).isNull())))
