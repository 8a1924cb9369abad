"""Daily summaries of each tool's alarms that add up over any range of days.

A summary holds the number of alarms, a sketch of the distinct lots and one of the delivery delays. Sketches of several days
are merged into that of the whole range, so a question about any range reads a few small rows for each tool and day and not the feed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waferline.functions.text import alarm_lot_id
from waferline.operators.core import row_hash
from waferline.sources.sinks import read_partitions, replace_partitions

#: Sizes of the sketches: distinct counts err by less than 1 % as a rule, and ranks of delays by less than 0.5 %.
LOT_BITS, DELAY_ITEMS = 14, 800
SUMMARY = T.StructType([
    T.StructField("frame_equip_id", T.StringType()), T.StructField("alarms", T.LongType()), T.StructField("lots", T.BinaryType()),
    T.StructField("delays", T.BinaryType()), T.StructField("hashes", T.DecimalType(38, 0)), T.StructField("day", T.DateType()),
])


def _alarms(t: Mapping[str, DataFrame]) -> DataFrame:
    """Each alarm once, with its day, lot and minutes until it was loaded."""
    delay = F.timestamp_diff("MICROSECOND", F.col("issue_datetime"), F.col("loaded_at")) / 60e6
    return t["alarm_history"].select(
        "alarm_id", "frame_equip_id", F.to_date("issue_datetime").alias("day"), alarm_lot_id("issue_details").alias("lot"), delay.alias("delay")
    ).distinct()


def _contents() -> Column:
    """A sum over hashes, which differs if any alarm does."""
    return F.sum(row_hash(["alarm_id", "lot", "delay"]).cast("decimal(38,0)")).cast("decimal(38,0)").alias("hashes")


def store_alarm_summaries(spark: SparkSession, t: Mapping[str, DataFrame], path: str) -> DataFrame:
    """Bring the summaries at ``path`` in line with the alarm feed and return them.

    Only days whose alarms differ from those summed up are written, so late alarms change their own days alone.
    """
    alarms, stored = _alarms(t), read_partitions(spark, path, SUMMARY)
    days, changed = [], F.lit(True)
    if stored is not None:
        now = alarms.groupBy("frame_equip_id", "day").agg(_contents())
        before = stored.select(*now.columns)
        differing = now.exceptAll(before).unionByName(before.exceptAll(now)).select("day").distinct()
        days = [r["day"] for r in differing.collect()]  # at most one value for each day of the history
        changed = F.col("day").isin(days)
    if stored is None or days:
        summaries = alarms.filter(changed).groupBy("frame_equip_id", "day").agg(
            F.count(F.lit(1)).alias("alarms"), F.hll_sketch_agg("lot", F.lit(LOT_BITS)).alias("lots"),
            F.kll_sketch_agg_double("delay", F.lit(DELAY_ITEMS)).alias("delays"), _contents(),
        )
        replace_partitions(summaries.select(*SUMMARY.names), path, "day", emptied=days)
    found = read_partitions(spark, path, SUMMARY)
    return spark.createDataFrame([], SUMMARY) if found is None else found.select(*SUMMARY.names)


def answers(summaries: DataFrame, *keys: str) -> DataFrame:
    """Alarms, distinct lots, and median and 99th percentile of the delays over the summaries of each key."""
    merged = summaries.groupBy(*keys).agg(
        F.sum("alarms").alias("alarms"), F.hll_union_agg("lots").alias("lots"), F.kll_merge_agg_double("delays").alias("delays")
    )
    return merged.select(
        *keys, "alarms", F.hll_sketch_estimate("lots").alias("est_lots"),
        *[F.kll_sketch_get_quantile_double("delays", F.lit(q)).alias(f"p{round(100 * q)}_delay") for q in (0.5, 0.99)],
    )


def trailing_answers(summaries: DataFrame, days: int = 28) -> DataFrame:
    """The answers for each tool and day with an alarm, over the ``days`` that end with it."""
    present = summaries.select(F.col("frame_equip_id").alias("tool"), F.col("day").alias("on_day"))
    each = summaries.withColumn("day", F.explode(F.sequence("day", F.date_add("day", days - 1))))
    asked = F.col("frame_equip_id").eqNullSafe(F.col("tool")) & (F.col("day") == F.col("on_day"))
    return answers(each.join(present, asked, "left_semi"), "frame_equip_id", "day")
