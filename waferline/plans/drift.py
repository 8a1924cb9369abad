"""Slow drifts of SPC channels, by exponentially weighted means."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waferline.operators.ordered import along_time


def weighted_means(points: DataFrame, key: str, weight: float) -> DataFrame:
    """Add ``ewma`` to points (``point_no`` from 1 without gaps, ``value``, ``mean``) of each key.

    ``ewma`` is ``weight * value`` plus ``1 - weight`` times that of the point before, ``mean`` before the first;
    ``weight`` lies between 0 and 1. Each key is cut into blocks of points that are summed up apart, so a key
    with very many points spreads over tasks. A block is so long that of all that lies before it only the block
    just before is left in a double; its last mean is carried over.
    """
    keep = 1 - weight
    length = math.ceil(60 * math.log(2) / -math.log(keep))
    place = F.col("point_no") - 1
    blocks = points.withColumn("_block", F.floor(place / length)).withColumn("_place", place % length)
    # Weights grow along the block, so that one running sum serves all of its points.
    grown = (F.col("value") - F.col("mean")) * F.pow(F.lit(keep), -F.col("_place"))
    running = F.sum(grown).over(Window.partitionBy(key, "_block").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0))
    blocks = blocks.withColumn("_own", weight * F.pow(F.lit(keep), F.col("_place")) * running)
    ends = blocks.filter(F.col("_place") == length - 1).select(key, (F.col("_block") + 1).alias("_block"), F.col("_own").alias("_carried"))
    carried = F.coalesce("_carried", F.lit(0.0)) * F.pow(F.lit(keep), F.col("_place") + 1)
    return blocks.join(ends, [key, "_block"], "left").select(*points.columns, (F.col("mean") + F.col("_own") + carried).alias("ewma"))


def channel_drift_scores(t: Mapping[str, DataFrame], weight: float = 0.2) -> DataFrame:
    """Exponentially weighted mean at each point of every channel, and its distance from the channel's mean.

    A point is the mean of a run's samples on the channel; points follow each other by the start of their
    run. ``score`` is the distance in standard errors of such a mean; beyond 3 on either side the
    channel drifts. It is null where all points of the channel are equal.
    """
    # Repeated samples count once; the markup is compared by its digest.
    samples = t["spc_sample"].withColumn("violations", F.sha2("violations", 256)).distinct()
    value = F.col("sample_value")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))
    points = samples.filter(finite).groupBy("ch_id", "instance_id").agg(F.avg(value).alias("value"))
    points = points.join(t["wf_instance"].select(F.col("id_").alias("instance_id"), "start_"), "instance_id")
    spread = F.when(F.min("value") < F.max("value"), F.stddev_samp("value"))
    channels = points.groupBy("ch_id").agg(F.avg("value").alias("mean"), spread.alias("spread"))
    numbered = along_time(points.withColumn("one", F.lit(1)), ["ch_id"], ["start_", "instance_id"], total=["one"])
    numbered = numbered.select("ch_id", "instance_id", (F.col("total_one") + 1).alias("point_no"), "value").join(channels, "ch_id")
    share = weight / (2 - weight) * (1 - F.pow(F.lit(1 - weight), 2 * F.col("point_no")))
    return weighted_means(numbered, "ch_id", weight).select(
        "ch_id", "instance_id", "point_no", "value", "ewma",
        ((F.col("ewma") - F.col("mean")) / (F.col("spread") * F.sqrt(share))).alias("score"),
    )
