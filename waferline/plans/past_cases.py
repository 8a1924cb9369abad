"""What became of earlier observations: recurrences after a fix, and precedents for open ones."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waferline.config import COMPLETED_STATUS
from waferline.operators.ordered import along_time
from waferline.plans import workflow as W

Tbl = Mapping[str, DataFrame]


def closed_cases(t: Tbl) -> DataFrame:
    """Completed observations with each distinct root cause that their investigations found."""
    causes = t["output_param"].filter((F.col("parameter_name") == "RC") & F.col("parameter_value").isNotNull())
    found = W.agg_root_cause_found(t).join(causes, "instance_id").select(
        F.col("parent_instance_id").alias("instance_id"), F.col("parameter_value").alias("root_cause")
    )
    completed = t["instance_status"].filter(F.col("status") == COMPLETED_STATUS)
    runs = W.observation_runs(t).filter(F.col("end_").isNotNull()).join(completed, "instance_id", "left_semi")
    return runs.select("instance_id", "start_", "end_").join(found.distinct(), "instance_id")


def root_cause_recurrence(t: Tbl, days: int = 56) -> DataFrame:
    """Per root cause, the closed cases after which the same tool and channel raised another observation.

    Observations are counted along time for each tool and channel, and a case reads the count at its end and
    ``days`` later, so the observations of a busy tool are never paired.
    """
    places = t["spc_sample"].filter(F.col("exval_07").isNotNull()).select("instance_id", "ch_id", "exval_07").distinct()
    cases = closed_cases(t)
    until = F.col("end_") + F.expr(f"INTERVAL {days} DAYS")
    itself = (F.col("start_") > F.col("end_")) & (F.col("start_") <= until)
    # At one time, observations come before the ends that count them.
    starts = W.observation_runs(t).select("instance_id", F.col("start_").alias("at"), F.lit(1).alias("runs"))
    ends = cases.select("instance_id", F.explode(F.array("end_", until)).alias("at"), F.lit(0).alias("runs"), itself.cast("int").alias("itself"))
    events = starts.unionByName(ends.distinct(), allowMissingColumns=True).join(places, "instance_id")
    seen = along_time(events.withColumn("asked", F.col("runs") == 0), ["ch_id", "exval_07"], ["at", "asked"], total=["runs"])
    later = seen.filter("asked").groupBy("instance_id", "ch_id", "exval_07").agg(
        (F.max("total_runs") - F.min("total_runs") > F.max("itself")).alias("again")
    )
    again = later.filter("again").select("instance_id", "again").distinct()
    return cases.join(again, "instance_id", "left").groupBy("root_cause").agg(
        F.count(F.lit(1)).alias("cases"),
        F.count("again").alias("recurred"),
        (F.count("again") / F.count(F.lit(1))).alias("recurrence_rate"),
    )


def similar_past_cases(t: Tbl, most: int = 5) -> DataFrame:
    """The latest closed cases on the process tool and step of each open observation.

    Only the latest cases of a tool and step can be among an observation's latest ones, so the others are
    dropped before the join.
    """
    place = ["exval_07", "exval_06"]
    places = t["spc_sample"].dropna(subset=place).select("instance_id", *place).distinct()
    past = closed_cases(t).groupBy("instance_id", "end_").agg(F.max("root_cause").alias("past_root_cause"))
    latest = [F.desc("past_end"), F.desc("past_instance_id")]
    past = past.join(places, "instance_id").select(
        *place, F.col("instance_id").alias("past_instance_id"), F.col("end_").alias("past_end"), "past_root_cause"
    )
    past = past.withColumn("rank", F.row_number().over(Window.partitionBy(*place).orderBy(*latest))).filter(F.col("rank") <= most)
    runs = W.observation_runs(t).filter(F.col("end_").isNull()).select("instance_id").join(places, "instance_id")
    pairs = runs.join(past, place).select("instance_id", "past_instance_id", "past_end", "past_root_cause").distinct()
    rank = F.row_number().over(Window.partitionBy("instance_id").orderBy(*latest))
    return pairs.select("instance_id", rank.alias("rank"), "past_instance_id", "past_end", "past_root_cause").filter(F.col("rank") <= most)
