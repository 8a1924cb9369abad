"""How long observations take to complete, with those still open taken into account."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferline.config import COMPLETED_STATUS, ReportConfig
from waferline.functions.timecalc import ts_lit
from waferline.operators.ordered import along_time
from waferline.plans import workflow as W


def survival(times: DataFrame, key: str) -> DataFrame:
    """Add ``open_share`` to the times of each key: the share still open after them, as estimated by Kaplan and Meier.

    ``times`` holds for each key and distinct time, as a timestamp counted from 1970, ``runs`` that were followed so
    long and ``completed`` of them. Both sums run along time hour by hour, so a key with very many times spreads over tasks.
    """
    zero = F.lit("1970-01-01").cast("timestamp_ntz")
    # Mirrored at 1970, longer times come first.
    followed = along_time(times.withColumn("_back", zero - (F.col("time") - zero)), [key], ["_back"], total=["runs"])
    at_risk = F.col("runs") + F.col("total_runs")
    left = 1 - F.col("completed") / at_risk
    steps = followed.withColumn("_none", (left <= 0).cast("int")).withColumn("_step", F.when(left > 0, F.ln(left)).otherwise(0.0))
    summed = along_time(steps.drop("_back", "total_runs"), [key], ["time"], total=["_none", "_step"])
    share = F.when(F.col("total__none") + F.col("_none") > 0, 0.0).otherwise(F.exp(F.col("total__step") + F.col("_step")))
    return summed.select(*times.columns, share.alias("open_share"))


def close_time_survival(t: Mapping[str, DataFrame], cfg: ReportConfig, days: int = 30) -> DataFrame:
    """Of each observation template the median minutes to complete and the share completed within ``days``.

    Runs that are open at ``as_of``, or ended otherwise, count as open for as long as they were followed. The median is null
    where more than half of the runs are estimated to take longer than any that completed. Runs that end before
    they start, and completed ones without an end, are left out.
    """
    as_of = ts_lit(cfg.as_of)
    status = t["instance_status"].select("instance_id", (F.col("status") == COMPLETED_STATUS).alias("_done"))
    done = F.coalesce("_done", F.lit(False))
    runs = W.observation_runs(t).join(status, "instance_id", "left").withColumn("_until", F.least("end_", as_of))
    runs = runs.filter((F.col("_until") >= F.col("start_")) & (F.col("end_").isNotNull() | ~done))
    time = F.lit("1970-01-01").cast("timestamp_ntz") + (F.col("_until") - F.col("start_"))
    times = runs.groupBy("template_name", time.alias("time")).agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(done & (F.col("end_") <= as_of)).alias("completed")
    )
    minutes = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01', time)") / 60e6
    half = (F.col("completed") > 0) & (F.col("open_share") <= 0.5 + 1e-9)
    return survival(times, "template_name").groupBy("template_name").agg(
        F.sum("runs").alias("runs"), F.sum("completed").alias("completed"),
        F.min(F.when(half, minutes)).alias("p50_minutes"),
        (1 - F.coalesce(F.min(F.when(minutes <= days * 24 * 60, F.col("open_share"))), F.lit(1.0))).alias("completed_30d"),
    )
