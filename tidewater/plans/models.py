"""Learned models over vessel activity: intentional-gap scoring and behaviour clusters.

Both train with Spark MLlib on the latest version of each event, so training
is distributed and every feature is a built-in column expression. Fitted
models are saved under the shared folder so a scoring job (or a restarted
one) loads them instead of training again.
"""

from __future__ import annotations

import datetime as dt
import json
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.ports import UNKNOWN_PORT
from tidewater.operators import events as ev
from tidewater.session import fresh_dir
from tidewater.sources.lake import fetched
from tidewater.sources.tables import LandedInputs

log = logging.getLogger(__name__)

# Gaps of run dates before this day train the classifier; later ones test it.
GAP_TEST_FROM = dt.date(2025, 5, 1)


def gap_examples(versions: DataFrame) -> DataFrame:
    """Labelled gaps with their features: duration, vessel type and flag, start hour and weekday."""
    gaps = versions.where((F.col("event_type") == "gap") & F.col("gap_is_intentional").isNotNull())
    return gaps.select(
        "event_id", "run_date", F.col("gap_is_intentional").alias("label"),
        F.col("gap_is_intentional").cast("double").alias("target"),
        F.log1p(F.greatest(F.col("gap_duration_hrs"), F.lit(0.0))).alias("log_hours"),
        F.col("gap_duration_hrs").isNull().cast("double").alias("no_hours"),
        F.coalesce("vessel_type", F.lit("unknown")).alias("vessel_type"),
        F.coalesce("vessel_flag", F.lit("unknown")).alias("vessel_flag"),
        F.coalesce(F.hour("start_timestamp").cast("double"), F.lit(-1.0)).alias("start_hour"),
        F.coalesce(F.dayofweek("start_timestamp").cast("double"), F.lit(-1.0)).alias("start_weekday"))


def gap_pipeline(seed: int = 7) -> Pipeline:
    stages = [
        Imputer(inputCols=["log_hours"], outputCols=["log_hours_f"], strategy="median"),
        StringIndexer(inputCols=["vessel_type", "vessel_flag"], outputCols=["type_ix", "flag_ix"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["type_ix", "flag_ix"], outputCols=["type_v", "flag_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["log_hours_f", "no_hours", "type_v", "flag_v", "start_hour", "start_weekday"],
                        outputCol="features"),
        GBTClassifier(labelCol="target", featuresCol="features", maxDepth=3, maxIter=30, seed=seed),
    ]
    return Pipeline(stages=stages)


def train_gap_classifier(versions: DataFrame, model_dir: str, test_from: dt.date = GAP_TEST_FROM):
    """Fit on gaps before ``test_from``, save the model, score later gaps.

    Returns (scored test rows, test area under the ROC curve).
    """
    # Fitting passes over the examples many times.
    examples = fetched(gap_examples(versions), "gap-examples")
    train = examples.where(F.col("run_date") < F.lit(test_from))
    test = examples.where(F.col("run_date") >= F.lit(test_from))
    model = gap_pipeline().fit(train)
    model.write().overwrite().save(f"{model_dir}/model")
    scored = PipelineModel.load(f"{model_dir}/model").transform(test)
    auc = BinaryClassificationEvaluator(labelCol="target", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(scored)
    report = {"test_from": test_from.isoformat(), "area_under_roc": auc}
    spark = versions.sparkSession
    spark.createDataFrame([(json.dumps(report),)], "value string").write.mode("overwrite").text(
        f"{model_dir}/report")
    log.info("intentional gap classifier: test area under ROC %.4f", auc)
    out = scored.select("event_id", "label", vector_to_array("probability")[1].alias("probability"))
    return out, auc


def intentional_gap_classifier(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Held-out gaps with their label and the predicted chance that the gap was intentional."""
    versions = ev.event_versions(LandedInputs(spark, tables_dir).vessel_events)
    scored, _ = train_gap_classifier(versions, model_dir or fresh_dir(spark, "gap-classifier"))
    return scored


# ---------------------------------------------------------------- behaviour clusters

PROFILE = ["port_hrs", "loitering_hrs", "gap_hrs", "intentional_gaps", "events", "ports_used"]


def vessel_profiles(versions: DataFrame, rules) -> DataFrame:
    """Per vessel, from each event counted once: hours in port, loitering and dark, gaps and ports."""
    port = rules.port_of("port_name")
    return (versions.where(F.col("vessel_id").isNotNull())
            .groupBy("vessel_id")
            .agg(F.coalesce(F.sum("port_visit_duration_hrs"), F.lit(0.0)).alias("port_hrs"),
                 F.coalesce(F.sum("loitering_duration_hrs"), F.lit(0.0)).alias("loitering_hrs"),
                 F.coalesce(F.sum("gap_duration_hrs"), F.lit(0.0)).alias("gap_hrs"),
                 F.count_if(F.col("gap_is_intentional")).cast("double").alias("intentional_gaps"),
                 F.count(F.lit(1)).cast("double").alias("events"),
                 F.count_distinct(F.when(port != UNKNOWN_PORT, port)).cast("double").alias("ports_used")))


def cluster_pipeline(k: int, seed: int = 11) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=[f"log_{c}" for c in PROFILE], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=50),
    ])


def vessel_behavior_clusters(spark: SparkSession, tables_dir: str, k: int = 5,
                             model_dir: str | None = None) -> DataFrame:
    """Each vessel's activity profile and the behaviour group KMeans puts it in.

    Hours are log-scaled and standardised first, so a few very busy vessels
    do not decide the groups alone. The fitted model is saved.
    """
    t = LandedInputs(spark, tables_dir)
    # Fitting passes over the profiles many times.
    profiles = fetched(vessel_profiles(ev.event_versions(t.vessel_events), t.port_rules), "vessel-profiles")
    prepared = profiles.select("*", *[F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(f"log_{c}")
                                      for c in PROFILE])
    model = cluster_pipeline(k).fit(prepared)
    model.write().overwrite().save(f"{model_dir or fresh_dir(spark, 'behaviour-clusters')}/model")
    return model.transform(prepared).select("vessel_id", F.col("cluster").cast("int").alias("cluster"), *PROFILE)
