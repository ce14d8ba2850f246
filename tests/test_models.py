"""Learned models: held-out quality of the gap classifier, and well-formed clusters."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tidewater.operators import events as ev
from tidewater.plans import models
from tidewater.sources.tables import LandedInputs


def test_gap_classifier_ranks_held_out_gaps(spark, tables, scratch):
    versions = ev.event_versions(LandedInputs(spark, tables("sf0.01")).vessel_events)
    scored, auc = models.train_gap_classifier(versions, scratch)
    assert auc >= 0.68
    rows = scored.collect()
    assert rows and all(0.0 <= r.probability <= 1.0 for r in rows)
    test_ids = (versions.where((F.col("event_type") == "gap") & F.col("gap_is_intentional").isNotNull()
                               & (F.col("run_date") >= F.lit(models.GAP_TEST_FROM)))
                .select("event_id").collect())
    assert sorted(r.event_id for r in rows) == sorted(r.event_id for r in test_ids)
    assert PipelineModel.load(f"{scratch}/model") is not None
    assert "area_under_roc" in spark.read.text(f"{scratch}/report").first()[0]


def test_behaviour_clusters_cover_each_vessel_once(spark, tables, scratch):
    out = models.vessel_behavior_clusters(spark, tables("sf0.01"), k=4, model_dir=scratch)
    rows = out.collect()
    ids = [r.vessel_id for r in rows]
    assert len(ids) == len(set(ids)) > 0
    assert {r.cluster for r in rows} <= set(range(4))
    assert PipelineModel.load(f"{scratch}/model") is not None
