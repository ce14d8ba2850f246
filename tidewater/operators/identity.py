"""Finding the vessel behind a reported name that may be misspelt.

Candidates have the report's type and flag and a name at most one slip away: a letter
dropped, added, replaced or swapped with its neighbour. Two such names share a text once the
right letter is left out of each, so candidates meet in an ordinary join on names with one
letter left out. How likely a candidate is follows from how often each kind of slip occurs
and in how many ways it could have altered the name. A report is left undecided unless one
vessel is clearly the likeliest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOOK = ["_name", "_type", "_flag"]
LETTERS = 26


def vessel_identities(versions: DataFrame, letters: int = 5) -> DataFrame:
    """(vessel_id, name, type, flag) as last seen under a name of at least ``letters`` letters."""
    named = versions.where(F.col("vessel_id").isNotNull() & (F.regexp_count("vessel_name", F.lit(r"\p{L}")) >= letters))
    seen = F.struct(F.col("vessel_name").alias("name"), F.col("vessel_type").alias("type"), F.col("vessel_flag").alias("flag"))
    return (named.groupBy("vessel_id").agg(F.max_by(seen, F.struct("start_timestamp", "event_id")).alias("v"))
            .select("vessel_id", "v.*"))


def _looks(rows: DataFrame) -> DataFrame:
    """Rows with their name, type and flag as compared: without case or outer white space, null as empty."""
    name = F.lower(F.regexp_replace("name", r"(?U)^\s+|\s+$", ""))
    return rows.select("*", *[F.coalesce(c, F.lit("")).alias(n) for n, c in zip(LOOK, [name, F.col("type"), F.col("flag")])])


def _one_left_out(name: str) -> Column:
    """The name itself and every text that is left when one of its characters is taken out."""
    shorter = F.transform(F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1))),
                          lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    return F.explode(F.array_distinct(F.array_append(shorter, F.col(name))))


def _slip(name: str, reported: str) -> Column:
    """(kind, ways): what turned the name into the reported one, and how many outcomes that kind has; null if more did."""
    n, near = F.length(name), F.levenshtein(name, reported)
    swapped = F.exists(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))), lambda i: F.concat(
        F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.lit(1)), F.substring(name, i, F.lit(1)),
        F.substring(name, i + 2, n)) == F.col(reported))

    def kind(label: str, ways: Column) -> Column:
        return F.struct(F.lit(label).alias("kind"), ways.cast("double").alias("ways"))

    return (F.when(near == 0, kind("same", F.lit(1)))
            .when((near == 1) & (F.length(reported) < n), kind("dropped", n))
            .when((near == 1) & (F.length(reported) > n), kind("added", n * LETTERS))
            .when(swapped, kind("swapped", n - 1))
            .when(near == 1, kind("replaced", n * LETTERS)))


def link_reports(reports: DataFrame, vessels: DataFrame, least: float = 0.95) -> DataFrame:
    """``reports`` with ``matched_vessel_id`` and ``probability``; both null where no vessel reaches ``least``.

    Both inputs have name, type and flag; ``vessels`` also vessel_id, each once. Vessels that look
    the same are one candidate with a count, and so are reports that say the same, so a
    frequent name doesn't multiply rows.
    """
    told = _looks(reports)
    known = _looks(vessels).groupBy(*LOOK).agg(F.count(F.lit(1)).alias("_vessels"), F.min("vessel_id").alias("_id"))
    said = told.select(*LOOK).distinct().withColumnRenamed("_name", "_said")
    near = (said.withColumn("_key", _one_left_out("_said"))
            .join(known.withColumn("_key", _one_left_out("_name")), ["_key", "_type", "_flag"])
            .select("_said", *LOOK, "_vessels", "_id").distinct()
            .withColumn("_slip", _slip("_name", "_said")).where("_slip is not null").select("*", "_slip.*").checkpoint())

    # How often each kind of slip occurs, from reports that only one vessel can explain; one more of each, so none is ruled out.
    sole = (near.groupBy("_said", "_type", "_flag").agg(F.sum("_vessels").alias("_all"), F.min("kind").alias("kind"))
            .where("_all = 1").groupBy("kind").agg(F.count(F.lit(1)).alias("_seen")))
    weight = (F.coalesce("_seen", F.lit(0)) + 1) / F.col("ways")
    best = (near.join(sole, "kind", "left").withColumn("_weight", weight).groupBy("_said", "_type", "_flag")
            .agg(F.max_by("_id", F.struct("_weight", "_id")).alias("_best"), F.max("_weight").alias("_top"),
                 F.sum(F.col("_weight") * F.col("_vessels")).alias("_sum"))
            .withColumn("_chance", F.least(F.col("_top") / F.col("_sum"), F.lit(1.0))).where(F.col("_chance") >= least)
            .select(F.col("_said").alias("_name"), "_type", "_flag", "_best", "_chance"))
    return told.join(best, LOOK, "left").select(*reports.columns, F.col("_best").alias("matched_vessel_id"),
                                                F.col("_chance").alias("probability"))


def link_quality(links: DataFrame, truth: str = "vessel_id") -> DataFrame:
    """One row: reports, matches, right matches, precision and recall, for reports whose vessel is known."""
    right = F.count_if(F.col("matched_vessel_id") == F.col(truth))
    return (links.agg(F.count(F.lit(1)).alias("reports"), F.count("matched_vessel_id").alias("matches"), right.alias("right"))
            .withColumn("precision", F.try_divide("right", "matches")).withColumn("recall", F.try_divide("right", "reports")))
