"""From raw documents to training tokens, stage by stage.

Each stage takes the documents that the one before kept, applies one operator of
tidewater.llm and returns documents again; the last returns piece ids. ``run`` writes
every stage's result to the shared folder, so a stopped or failed stage starts from
the last one that finished.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.exact_dedup import drop_copies
from tidewater.llm.piece_lattice import encode_pieces
from tidewater.llm.simhash import drop_near_duplicates
from tidewater.llm.source_mix import mixed_documents
from tidewater.llm.tables import read_table, saved, with_ids
from tidewater.llm.toxicity import drop_toxic, held_out

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labelled ones, doesn't reject."""
    return drop_toxic(docs, read_table(spark, tables_dir, "labels").where(~held_out()))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that their sources reach their target weights."""
    return mixed_documents(docs)


def as_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of each document, with its two next best segmentations."""
    return encode_pieces(docs)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("source mix", mixed),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; rows without an id get one, so that every stage judges them."""
    docs = with_ids(read_table(spark, tables_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
