"""Automatic modelling of a labelled table: role inference, role-based
encoding, label checks, family comparison, a reserved test share, scoring and
a saved workflow."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.operators.encoding import fit_encoder, infer_roles, slot_checks
from featureworks.operators.modeling import hash_split, make_estimator, positive_probability, roc_auc
from featureworks.plans.credit import _t, assign_folds
from featureworks.plans.credit_models import compare_families, leaderboard
from featureworks.session import work_path

log = logging.getLogger(__name__)


def auto_vectorize(spark: SparkSession, folder: str) -> DataFrame:
    """Every application encoded by column role into one numeric feature array."""
    apps = _t(spark, folder, "applications")
    roles = infer_roles(apps, "target", exclude=["sk_id_curr"])
    log.info("roles: %s", roles.roles)
    enc = fit_encoder(apps.where(F.col("target").isNotNull()), roles)
    out = enc.transform(apps, ["sk_id_curr"])
    return out.select("sk_id_curr", vector_to_array("features").alias("features"))


def auto_model(spark: SparkSession, folder: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Applications scored by the best automatically built and checked classifier."""
    base = out_dir or work_path(spark, "auto_model")
    apps = _t(spark, folder, "applications")
    roles = infer_roles(apps, "target", exclude=["sk_id_curr"])
    log.info("inferred roles: %s", roles.roles)
    labelled = hash_split(apps.where(F.col("target").isNotNull()), "sk_id_curr", seed, 0.1, "reserved").cache()
    train = labelled.where(~F.col("reserved"))
    enc = fit_encoder(train, roles)
    encoded = enc.transform(train, ["sk_id_curr", "target"])
    dropped = slot_checks(encoded, "target", enc.slots)
    log.info("dropped features: %s", dropped)
    enc = fit_encoder(train, roles, drop_slots=[s for s, _ in dropped])
    data = enc.transform(train, ["sk_id_curr", "target"]).withColumn("label", F.col("target").cast("double"))
    data = assign_folds(data, "sk_id_curr", 3, "target").cache()
    chosen: dict[str, dict] = {}
    board = compare_families(data, "label", "fold", chosen=chosen)
    log.info("leaderboard: %s", board)
    best_family = leaderboard(spark, board).where("best").first()["family"]
    model = make_estimator(best_family, "classification", **chosen[best_family]).fit(data)
    workflow = PipelineModel(stages=enc.stages(["sk_id_curr", "target"]) + [model])
    workflow.write().overwrite().save(f"{base}/workflow")
    workflow = PipelineModel.load(f"{base}/workflow")
    test = workflow.transform(labelled.where(F.col("reserved"))).withColumn("label", F.col("target").cast("double"))
    log.info("reserved-test ROC AUC %.5f", roc_auc(test, "label", "rawPrediction"))
    scored = workflow.transform(apps)
    p = positive_probability()
    return scored.select("sk_id_curr", p.alias("probability"), (p >= 0.5).cast("int").alias("prediction"))
