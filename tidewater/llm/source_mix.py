"""Mixing sources to target weights by capped water-filling, with seeded repetitions of whole documents.

Each source gets a share of the total in proportion to its weight, but never more
than ``max_epochs`` times its own size; what a clamped source can't take goes to
the others by weight, until none is above its limit. A source whose target is 1.3
times its size is then repeated once in full and three tenths of it a second time:
the documents with the smallest seeded hashes, up to the wanted number of words.

Only DataFrame functions run. Documents are summed per source and hash range before
any shuffle, so a hot source costs no more than others, and the decision for a
document needs only the small table of sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import read_table, saved

WORD = r"[^\x20\x09-\x0D]+"
# Hash ranges per source: 4,096 of equal width, taken from the top 12 bits.
RANGE_SHIFT = 52


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw(id_column: Column, seed: int) -> Column:
    """A seeded hash of the id, from 0 to 2^63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(id_column, F.lit(seed)), 1)


def cycle_weights(sizes: DataFrame, weights: tuple[float, ...], source_col: str = "source") -> DataFrame:
    """(source, weight): sources by code point, null last, take the weights in turn.

    The order is worked out over one row per source.
    """
    position = F.row_number().over(Window.orderBy(F.col(source_col).asc_nulls_last())) - 1
    chosen = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (position % len(weights) + 1).cast("int"))
    return sizes.select(source_col).distinct().select(source_col, chosen.alias("weight"))


def fill_targets(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to (source_size, weight, ...): total shared by weight, clamped at max_epochs x source_size.

    Each pass clamps the sources above their limit and shares the rest among the
    others; only two sums come back to the driver. It ends when a pass clamps none.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    level = 0.0
    while True:
        clamped = limit <= F.lit(level) * F.col("weight")
        full, weight = sources.agg(F.coalesce(F.sum(F.when(clamped, limit)), F.lit(0.0)),
                                   F.coalesce(F.sum(F.when(~clamped, F.col("weight"))), F.lit(0.0))).first()
        if weight <= 0:
            return sources.withColumn("target", limit)
        if (total - full) / weight <= level:
            return sources.withColumn("target", F.least(limit, F.lit(level) * F.col("weight")))
        level = (total - full) / weight


def plan_mix(sizes: DataFrame, weights: DataFrame, total: float, max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """One row per source: source_size, weight, target, whole repetitions and the hash up to which one more is taken.

    ``sizes`` holds (doc_id, source, size); ``weights`` holds (source, weight).
    """
    spread = sizes.select("source", "size", draw(F.col("doc_id"), seed).alias("draw"))
    spread = spread.withColumn("range", F.shiftright("draw", RANGE_SHIFT - 1))
    ranges = saved(spread.groupBy("source", "range").agg(F.sum("size").alias("words")), "mix-ranges")
    sources = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    sources = saved(sources.join(weights.select(F.col("source").alias("_source"), "weight"),
                                 F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), "mix-sources")
    filled = fill_targets(sources, total, max_epochs)
    whole = F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1)))
    filled = (filled.withColumn("whole", whole)
              .withColumn("part", F.col("target") - F.col("whole") * F.col("source_size")))

    # The range in which the wanted part ends, then the document within that range.
    run = Window.partitionBy("source").orderBy("range")
    wanted = filled.select(F.col("source").alias("_source"), "part")
    ends = (ranges.withColumn("before", F.sum("words").over(run) - F.col("words"))
            .join(wanted, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .where((F.col("before") <= F.col("part")) & (F.col("part") < F.col("before") + F.col("words")))
            .select(F.col("source").alias("_source"), F.col("range").alias("_range"),
                    (F.col("part") - F.col("before")).alias("left")))
    inside = spread.join(ends, F.col("source").eqNullSafe(F.col("_source")) & (F.col("range") == F.col("_range")))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("draw").rangeBetween(Window.unboundedPreceding, 0))
    last = (inside.withColumn("upto", upto).where(F.col("upto") - F.col("size") / 2 <= F.col("left"))
            .groupBy("source").agg(F.max("draw").alias("last_draw")))
    cuts = (ends.join(last, F.col("_source").eqNullSafe(F.col("source")), "left")
            .select("_source", F.coalesce("last_draw", F.shiftleft("_range", RANGE_SHIFT - 1) - 1).alias("cut")))
    return saved(filled.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left")
                 .select("source", "source_size", "weight", "target", "whole",
                         # Where whole repetitions reach the target, no document is taken once more.
                         F.when(F.col("part") > 0, F.col("cut")).otherwise(-1).cast("long").alias("cut")), "mix-plan")


def repetitions(docs: DataFrame, plan: DataFrame, seed: int = 17) -> DataFrame:
    """``docs`` with ``repeats`` (how often the mix takes the document) and its source's size and target."""
    chosen = plan.select(F.col("source").alias("_source"), "source_size", "target", "whole", "cut")
    more = (draw(F.col("doc_id"), seed) <= F.col("cut")).cast("long")
    return (docs.join(chosen, docs["source"].eqNullSafe(F.col("_source")))
            .withColumn("repeats", F.col("whole") + F.coalesce(more, F.lit(0))).drop("_source", "whole", "cut"))


def sized_plan(docs: DataFrame, share: float, weights: tuple[float, ...], max_epochs: float,
               seed: int) -> tuple[DataFrame, DataFrame]:
    """The words of each document, and the plan of a mix that holds ``share`` times all of them."""
    sizes = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    total = share * (sizes.agg(F.sum("size")).first()[0] or 0)
    return sizes, plan_mix(sizes, cycle_weights(sizes, weights), total, max_epochs, seed)


def mix_sources(docs: DataFrame, share: float = 1.5, weights: tuple[float, ...] = (5, 2, 1),
                max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """(doc_id, source, size, source_size, target, repeats) of every document.

    A null text has no words; a null source is a source of its own; rows that
    repeat an id share one draw. An empty table gives an empty result.
    """
    sizes, plan = sized_plan(docs, share, weights, max_epochs, seed)
    return repetitions(sizes, plan, seed)


def mixed_documents(docs: DataFrame, share: float = 1.5, weights: tuple[float, ...] = (5, 2, 1),
                    max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """The mix itself: every document as often as the mix takes it, with its own columns only."""
    _, plan = sized_plan(docs, share, weights, max_epochs, seed)
    repeated = repetitions(docs.select("doc_id", "source", F.struct("*").alias("_row")), plan, seed)
    copies = repeated.where("repeats > 0").select("_row", F.explode(F.sequence(F.lit(1), F.col("repeats"))))
    return copies.select("_row.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix of all documents takes from each: weights 5, 2, 1 in turn, at most two epochs."""
    mix = mix_sources(read_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken"))
