"""Learned scores for open observations, trained with Spark ML on completed ones.

Both models describe a run by its template, the area of its first sample's channel, its process
tool and its impact level; each categorical feature is indexed (unseen values get their own
index) and one-hot encoded, so training and scoring are distributed and the model is small.

* root-cause likelihood: logistic regression of "an investigation of the run found a root cause"
  over completed observations that have at least one qualifying child investigation;
* close-time forecast: linear regression of log(1 + minutes to close) over completed runs with an
  end at or after their start; predictions are turned back into minutes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferline.config import COMPLETED_STATUS
from waferline.functions import timecalc as TC
from waferline.plans import workflow as W

Tbl = Mapping[str, DataFrame]

FEATURES = ("template_name", "area", "process_tool_name", "level")


def run_features(t: Tbl) -> DataFrame:
    """One row per observation run: id, start, end, status and the four categorical features
    (missing or blank values become the text 'NA')."""
    runs = W.observation_runs(t).select("instance_id", "template_name", "start_", "end_")
    first = (
        W.observation_samples(t)
        .filter(F.col("seq_num") == 1)
        .groupBy("instance_id")
        .agg(F.max(F.struct("ch_id", "exval_07")).alias("_s"))
        .select("instance_id", F.col("_s.ch_id").alias("ch_id"), F.col("_s.exval_07").alias("process_tool_name"))
    )
    channels = t["spc_channel"].select("ch_id", F.upper(F.rtrim("cf_value_11")).alias("area"))
    status = t["instance_status"].select("instance_id", "status")
    out = (
        runs.join(first, "instance_id", "left")
        .join(channels, "ch_id", "left")
        .join(W.run_levels(t), "instance_id", "left")
        .join(status, "instance_id", "left")
    )
    return out.select(
        "instance_id", "start_", "end_", "status",
        *[F.when(F.trim(F.col(c)) == "", F.lit("NA")).otherwise(F.coalesce(F.col(c), F.lit("NA"))).alias(c)
          for c in FEATURES],
    )


def _encoder_stages():
    indexed = [f"{c}_idx" for c in FEATURES]
    onehot = [f"{c}_vec" for c in FEATURES]
    return [
        StringIndexer(inputCols=list(FEATURES), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=onehot, handleInvalid="keep"),
        VectorAssembler(inputCols=onehot, outputCol="features"),
    ]


def root_cause_training(t: Tbl) -> DataFrame:
    """Completed observations with a qualifying investigation, labelled 1.0 when any of their
    investigations recorded a root cause."""
    found = (
        W.agg_root_cause_found(t)
        .groupBy(F.col("parent_instance_id").alias("instance_id"))
        .agg(F.max("root_cause_found").cast("double").alias("label"))
    )
    runs = run_features(t).filter(F.col("status") == COMPLETED_STATUS)
    return runs.join(found, "instance_id")


def fit_root_cause_model(training: DataFrame) -> PipelineModel:
    # Most one-hot categories (tools, templates) are rare; a firm L2 penalty keeps their weights
    # near zero unless the data support them, which held-out log loss prefers over a weak one.
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.3, maxIter=50)
    return Pipeline(stages=[*_encoder_stages(), lr]).fit(training)


def open_runs(t: Tbl) -> DataFrame:
    """Observation runs still open: no end and not completed."""
    runs = run_features(t)
    return runs.filter(F.col("end_").isNull() & ~F.col("status").eqNullSafe(F.lit(COMPLETED_STATUS)))


def root_cause_likelihood(t: Tbl) -> DataFrame:
    """Each open observation with the learned probability that its investigation finds a root cause."""
    model = fit_root_cause_model(root_cause_training(t))
    scored = model.transform(open_runs(t))
    return scored.select(
        "instance_id", *FEATURES,
        vector_to_array("probability")[1].alias("root_cause_probability"),
    )


def close_time_training(t: Tbl) -> DataFrame:
    runs = run_features(t).filter(
        (F.col("status") == COMPLETED_STATUS) & F.col("end_").isNotNull() & (F.col("end_") >= F.col("start_"))
    )
    return runs.withColumn("minutes_to_close", TC.minutes_between("start_", "end_")).withColumn(
        "label", F.log1p("minutes_to_close")
    )


def fit_close_time_model(training: DataFrame) -> PipelineModel:
    lr = LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)
    return Pipeline(stages=[*_encoder_stages(), lr]).fit(training)


def predicted_minutes(model: PipelineModel, runs: DataFrame) -> DataFrame:
    return model.transform(runs).withColumn("predicted_minutes_to_close", F.greatest(F.expm1("prediction"), F.lit(0.0)))


def close_time_forecast(t: Tbl) -> DataFrame:
    """Each open observation with its predicted minutes from start to close."""
    model = fit_close_time_model(close_time_training(t))
    return predicted_minutes(model, open_runs(t)).select(
        "instance_id", *FEATURES, "start_", "predicted_minutes_to_close"
    )
