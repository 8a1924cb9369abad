"""Analytic jobs over observation runs: weekly volumes, root-cause rates, close times, backlogs,
tool and channel rankings, chronic tools, repeated lots, investigation timing and lot-tool
components.

Observation runs are runs of templates LIKE 'F10%_Observation%'; a run's week is the work week
containing its start (a run in overlapping weeks counts in each, one outside every week drops).
Counts are of distinct run ids; run ids are unique in ``wf_instance``, so after the week join a
count of rows per group is the count of distinct runs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waferline.config import COMPLETED_STATUS, ReportConfig
from waferline.functions import timecalc as TC
from waferline.operators.graph import bipartite_components
from waferline.operators.core import broadcast_if_small
from waferline.plans import workflow as W

Tbl = Mapping[str, DataFrame]


def _runs_by_week(t: Tbl, keep=("ww",)) -> DataFrame:
    runs = W.observation_runs(t).select("instance_id", "template_name", "start_", "end_")
    return W.week_label_of_start(t, runs, "start_", keep)


def _completed(t: Tbl, runs: DataFrame) -> DataFrame:
    status = t["instance_status"].filter(F.col("status") == COMPLETED_STATUS).select("instance_id")
    return runs.join(status, "instance_id", "left_semi")


def weekly_observation_counts(t: Tbl) -> DataFrame:
    """Observation runs opened per start week, template and instance type."""
    runs = _runs_by_week(t)
    types = W.classify_instance_type(t).select("instance_id", "instance_type")
    return (
        runs.join(types, "instance_id")
        .groupBy("ww", "template_name", "instance_type")
        .agg(F.count(F.lit(1)).alias("observations"))
    )


def root_cause_rate(t: Tbl) -> DataFrame:
    """Share of completed observations whose investigations found a root cause, per start week
    and template."""
    runs = _completed(t, _runs_by_week(t))
    found = (
        W.agg_root_cause_found(t)
        .filter(F.col("root_cause_found") == 1)
        .select(F.col("parent_instance_id").alias("instance_id"))
        .distinct()
        .withColumn("_found", F.lit(1))
    )
    g = runs.join(found, "instance_id", "left").groupBy("ww", "template_name")
    out = g.agg(F.count(F.lit(1)).alias("completed"), F.count("_found").alias("with_root_cause"))
    return out.withColumn("rate", F.col("with_root_cause") / F.col("completed"))


def close_time_by_area_week(t: Tbl) -> DataFrame:
    """Count, mean and maximum minutes to close of completed observations per start week and area."""
    runs = _completed(t, _runs_by_week(t)).filter(F.col("end_").isNotNull())
    areas = W.strip_site_prefix(t).select(
        F.col("processinstance_").alias("instance_id"), F.upper(F.trim("area")).alias("area")
    )
    rows = runs.join(areas, "instance_id", "left").withColumn("_m", TC.minutes_between("start_", "end_"))
    return rows.groupBy("ww", "area").agg(
        F.count(F.lit(1)).alias("closed"), F.avg("_m").alias("avg_minutes"), F.max("_m").alias("max_minutes")
    )


AGE_BUCKETS = (("<1d", 1), ("1-7d", 7), ("7-28d", 28))  # label and exclusive upper bound in days


def open_observation_backlog(t: Tbl, cfg: ReportConfig) -> DataFrame:
    """Observation runs open at ``as_of``, per template and age bucket."""
    as_of = TC.ts_lit(cfg.as_of)
    runs = W.observation_runs(t).filter(F.col("end_").isNull() & (F.col("start_") <= as_of))
    age = F.timestamp_diff("MICROSECOND", F.col("start_"), as_of)
    bucket = None
    for label, days in AGE_BUCKETS:
        cond = age < F.lit(days * 86_400_000_000)
        bucket = F.when(cond, label) if bucket is None else bucket.when(cond, label)
    runs = runs.withColumn("age_bucket", bucket.otherwise(">=28d"))
    return runs.groupBy("template_name", "age_bucket").agg(
        F.count(F.lit(1)).alias("open_runs"), F.min("start_").alias("oldest_start")
    )


def _run_tools(t: Tbl) -> DataFrame:
    return (
        t["spc_sample"]
        .filter(F.col("exval_07").isNotNull())
        .select("instance_id", F.col("exval_07").alias("process_tool_name"))
        .distinct()
    )


def tool_observation_ranking(t: Tbl, top: int = 10) -> DataFrame:
    """Top process tools by observation runs in each start week.

    The ranking window is partitioned by week over one row per (week, tool), so its groups are
    bounded by the number of tools."""
    runs = _runs_by_week(t).select("instance_id", "ww")
    per_tool = runs.join(_run_tools(t), "instance_id").groupBy("ww", "process_tool_name").agg(
        F.count(F.lit(1)).alias("observations")
    )
    w = Window.partitionBy("ww").orderBy(F.desc("observations"), F.asc("process_tool_name"))
    ranked = per_tool.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select("ww", F.col("rank").cast("int").alias("rank"), "process_tool_name", "observations")


def channel_violation_counts(t: Tbl) -> DataFrame:
    """Observation runs per SPC channel and start week."""
    runs = _runs_by_week(t).select("instance_id", "ww")
    chans = t["spc_sample"].select("instance_id", "ch_id").distinct()
    per = runs.join(chans, "instance_id").groupBy("ch_id", "ww").agg(F.count(F.lit(1)).alias("observations"))
    names = broadcast_if_small(t["spc_channel"].select("ch_id", "ch_name"))
    return per.join(names, "ch_id", "left").select("ch_id", "ww", "ch_name", "observations")


def channel_excursion_trend(t: Tbl) -> DataFrame:
    """Samples per SPC channel and start week of their run: how many have violations, and their mean
    value, so a drifting channel shows before observations pile up.

    Samples that are equal in every column count once; those without a run or a week are left out, and
    null and NaN values are left out of the mean.
    """
    runs = t["wf_instance"].select(F.col("id_").alias("instance_id"), "start_")
    weeks = W.week_label_of_start(t, runs, "start_", ("mfg_ww_seq_no", "ww"))
    samples = t["spc_sample"].distinct().select(
        "instance_id", "ch_id", F.nanvl("sample_value", F.lit(None)).alias("_value"),
        (F.trim(F.coalesce("violations", F.lit(""))) != "").cast("long").alias("_flagged"),
    )
    return samples.join(weeks, "instance_id").groupBy("ch_id", "mfg_ww_seq_no", "ww").agg(
        F.count(F.lit(1)).alias("samples"), F.sum("_flagged").alias("flagged"),
        F.avg("_flagged").alias("flagged_share"), F.avg("_value").alias("mean_value"),
    )


def operator_workload(t: Tbl) -> DataFrame:
    """Completed observations per operator (each distinct operator value of a run, or
    'Not Assigned'), with their mean minutes to close."""
    runs = _completed(t, W.observation_runs(t).select("instance_id", "start_", "end_"))
    ops = (
        t["wf_variable"]
        .filter((F.col("name_") == "operator") & F.col("stringvalue_").isNotNull())
        .select(F.col("processinstance_").alias("instance_id"), F.col("stringvalue_").alias("operator"))
        .distinct()
    )
    rows = runs.join(ops, "instance_id", "left").withColumn(
        "operator", F.coalesce(F.col("operator"), F.lit("Not Assigned"))
    )
    rows = rows.withColumn("_m", TC.minutes_between("start_", "end_"))
    return rows.groupBy("operator").agg(F.count(F.lit(1)).alias("completed"), F.avg("_m").alias("avg_min_to_close"))


def chronic_tools(t: Tbl, window_weeks: int = 4, min_active: int = 3) -> DataFrame:
    """Tools active (raising an observation) in at least ``min_active`` of the ``window_weeks``
    consecutive weeks ending at each week they are active in.

    Each active (tool, week) is spread to the weeks whose window contains it, then counted: an
    aggregate over one row per tool and week, with no window over a tool's history."""
    runs = _runs_by_week(t, ("mfg_ww_seq_no",)).select("instance_id", "mfg_ww_seq_no")
    active = runs.join(_run_tools(t), "instance_id").select("process_tool_name", "mfg_ww_seq_no").distinct()
    spread = active.select(
        "process_tool_name", "mfg_ww_seq_no", F.explode(F.sequence(F.lit(0), F.lit(window_weeks - 1))).alias("_k")
    ).select("process_tool_name", (F.col("mfg_ww_seq_no") + F.col("_k")).alias("mfg_ww_seq_no"))
    counts = spread.groupBy("process_tool_name", "mfg_ww_seq_no").agg(F.count(F.lit(1)).cast("int").alias("weeks_active"))
    out = counts.join(active, ["process_tool_name", "mfg_ww_seq_no"], "left_semi")
    return out.filter(F.col("weeks_active") >= min_active)


def lot_repeat_observations(t: Tbl) -> DataFrame:
    """Lots that triggered two or more observation runs, with their start span and tool count."""
    runs = W.observation_runs(t).select("instance_id", "start_")
    s = t["spc_sample"].filter(F.col("exval_12").isNotNull()).select(
        "instance_id", F.col("exval_12").alias("lot_id"), F.col("exval_07").alias("tool")
    )
    rows = s.join(runs, "instance_id")
    per_lot = (
        rows.select("lot_id", "instance_id", "start_")
        .distinct()
        .groupBy("lot_id")
        .agg(F.count(F.lit(1)).alias("runs"), F.min("start_").alias("first_start"), F.max("start_").alias("last_start"))
        .filter(F.col("runs") >= 2)
    )
    tools = rows.filter(F.col("tool").isNotNull()).select("lot_id", "tool").distinct().groupBy("lot_id").agg(
        F.count(F.lit(1)).alias("tools")
    )
    out = per_lot.join(tools, "lot_id", "left")
    return out.select("lot_id", "runs", "first_start", "last_start", F.coalesce("tools", F.lit(0)).alias("tools"))


def investigation_duration(t: Tbl) -> DataFrame:
    """Minutes from start to the first investigation and from there to close, per observation
    that reached investigation."""
    first = (
        W.join_milestone(t)
        .filter(F.col("investigation_start_time").isNotNull())
        .groupBy("instance_id")
        .agg(F.min("investigation_start_time").alias("first_investigation_start"))
    )
    runs = W.observation_runs(t).select("instance_id", "start_", "end_")
    rows = runs.join(first, "instance_id")
    return rows.select(
        "instance_id",
        "first_investigation_start",
        TC.minutes_between("start_", "first_investigation_start").alias("minutes_to_investigation"),
        TC.minutes_between("first_investigation_start", "end_").alias("minutes_investigating"),
    )


def close_time_quantiles(t: Tbl, accuracy: int = 100_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of minutes to close per template.

    ``percentile_approx`` keeps a mergeable quantile summary per template and partition, so a
    template with most of the runs is still summarised map-side; its rank error is at most
    n / ``accuracy``."""
    runs = _completed(t, W.observation_runs(t).select("instance_id", "template_name", "start_", "end_"))
    runs = runs.filter(F.col("end_").isNotNull()).withColumn("_m", TC.minutes_between("start_", "end_"))
    q = F.percentile_approx("_m", [0.5, 0.9, 0.99], accuracy)
    out = runs.groupBy("template_name").agg(F.count(F.lit(1)).alias("closed"), q.alias("_q"))
    return out.select(
        "template_name", "closed", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def lot_tool_components(t: Tbl) -> DataFrame:
    """Connected groups of lots and tools linked by observation samples.

    Each lot is labelled with the least lot id of its component and the component's lot and tool
    counts; lots without tools are components of their own."""
    runs = W.observation_runs(t).select("instance_id")
    s = t["spc_sample"].filter(F.col("exval_12").isNotNull()).select(
        "instance_id", F.col("exval_12").alias("lot_id"), F.col("exval_07").alias("tool")
    )
    rows = s.join(runs, "instance_id", "left_semi")
    lots = rows.select("lot_id").distinct()
    edges = rows.filter(F.col("tool").isNotNull()).select("lot_id", "tool").distinct()
    labels, tool_labels = bipartite_components(lots, edges, "lot_id", "tool")
    lot_counts = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_lots"))
    tool_counts = tool_labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_tools"))
    out = labels.join(lot_counts, "component").join(tool_counts, "component", "left")
    return out.select(
        "lot_id", "component", "component_lots", F.coalesce("component_tools", F.lit(0)).alias("component_tools")
    )

