"""Visitor revenue prediction from flattened web sessions.

Sessions before 2025-07-01 train a regressor of log revenue per session;
later sessions are scored and their predictions summed per visitor in revenue
space.  Folds are assigned per visitor, so one visitor's sessions never sit on
both sides of a fold.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.operators.aggregates import log_space_rollup
from featureworks.operators.encoding import fit_encoder, infer_roles
from featureworks.operators.modeling import cross_validate, make_estimator
from featureworks.plans.sessions import REVENUE_UNIT, SCORE_FROM, flat_sessions
from featureworks.session import bounded_partitions, work_path

log = logging.getLogger(__name__)
NOT_FEATURES = ["fullVisitorId", "sessionId", "visitId", "date", "totals_transactionRevenue",
                "socialEngagementType", "trafficSource_adwordsClickInfo", "trafficSource_campaignCode"]
FAMILIES = {"linear": {"regParam": 0.1, "maxIter": 50}, "forest": {"numTrees": 30, "maxDepth": 6},
            "boosted": {"maxIter": 20, "maxDepth": 4}}


def session_revenue_model(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per visitor with July-August sessions: predicted log revenue, summed in revenue space."""
    base = out_dir or work_path(spark, "session_revenue")
    flat = flat_sessions(spark, folder).withColumn(
        "label", F.log1p(F.coalesce(F.col("totals_transactionRevenue"), F.lit(0.0)) / REVENUE_UNIT))
    flat.where(F.col("date") < SCORE_FROM).write.mode("overwrite").parquet(f"{base}/train")
    flat.where(F.col("date") >= SCORE_FROM).write.mode("overwrite").parquet(f"{base}/score")
    train = spark.read.parquet(f"{base}/train")
    score = spark.read.parquet(f"{base}/score")
    predictors = train.drop(*NOT_FEATURES, "label")
    roles = infer_roles(predictors)
    enc = fit_encoder(train, roles)
    keep = ["fullVisitorId", "label"]
    # Encoded rows are far larger than the files they come from.
    data = enc.transform(bounded_partitions(train), keep).withColumn(
        "fold", F.pmod(F.xxhash64(F.lit(7), F.col("fullVisitorId")), F.lit(3)).cast("int")).cache()
    ev = RegressionEvaluator(labelCol="label", metricName="rmse")
    board = []
    for fam, params in FAMILIES.items():
        est = make_estimator(fam, "regression", **params)
        cv = cross_validate(data, est, [{}], ev, "fold", num_folds=3)
        board.append((fam, float(cv.avgMetrics[0])))
    log.info("cross-validated RMSE by family: %s", board)
    best = min(board, key=lambda t: (t[1], list(FAMILIES).index(t[0])))[0]
    model = make_estimator(best, "regression", **FAMILIES[best]).fit(data)
    workflow = PipelineModel(stages=enc.stages(keep) + [model])
    workflow.write().overwrite().save(f"{base}/model")
    scored = PipelineModel.load(f"{base}/model").transform(score.withColumn("label", F.lit(0.0)))
    visitors = log_space_rollup(scored, "fullVisitorId", "prediction", "PredictedLogRevenue")
    visitors.repartition(1).write.mode("overwrite").option("header", True).csv(f"{base}/predictions")
    return spark.read.schema("fullVisitorId string, PredictedLogRevenue double").option(
        "header", True).csv(f"{base}/predictions")
