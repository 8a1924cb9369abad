"""The observation reports: recent, historic, their combined merge and their union.

The recent report repeats a run's samples once per token of the run: tokens are pre-aggregated to a
count per run and the rows repeated after a many-to-one join, so a run with very many tokens never
produces a skewed many-to-many join. The historic review has one row per run: whatever a run has
several of (operators, investigations, first samples) is aggregated before it is joined.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waferline.config import (
    COMBINED_RECENT_STATUSES,
    COMPLETED_STATUS,
    DIFFUSION_TEMPLATE,
    DISPOSITION_MARKER,
    ReportConfig,
)
from waferline.functions import classify as C
from waferline.functions import text as X
from waferline.functions import timecalc as TC
from waferline.operators.calendar import join_calendar_range
from waferline.operators.core import (
    align,
    broadcast_if_small,
    full_outer_reconcile,
    latest_per_key,
    repeat_rows,
    row_multiplicity,
    union_distinct,
)
from waferline.plans import workflow as W

Tbl = Mapping[str, DataFrame]

RECENT_COLUMNS = (
    "area", "ecap_area", "ww", "template_name", "ch_id", "ch_name", "seq_num", "design_id", "lot_id",
    "parameter_name", "step_name", "process_tool_name", "process_tool_type", "process_position",
    "process_step_name", "process_recipe", "instance_type", "impacted_level", "impacting_area",
    "impacting_step", "impacted_tool", "dts_string", "collection_type", "chart_type", "instance_id", "status",
    "last_node_update", "observation_start_time",
)

RC_FLAG_COLUMNS = ("rc_charting", "rc_equip", "rc_incoming", "rc_metro", "rc_process", "rc_none", "rc_swr")
DISPOSITION_FLAG_COLUMNS = ("dqdr", "rqdr", "cqdr", "sqdr")
BYPASS_FLAG_COLUMNS = ("bypass_metric", "bypass_metro_metric")
VISIT_FLAG_COLUMNS = ("charting_visit", "equip_visit", "incoming_visit", "metro_visit", "process_visit", "swr_visit")


def _of_runs(rows: DataFrame, key: str, runs: DataFrame) -> DataFrame:
    """The rows whose run is among ``runs``."""
    wanted = runs.select(F.col("instance_id").alias("_wanted"))
    return rows.join(wanted, F.col(key) == F.col("_wanted"), "left_semi")


def _channels(t: Tbl) -> DataFrame:
    return broadcast_if_small(
        t["spc_channel"].select("ch_id", "ch_name", F.col("cf_value_11").alias("channel_area"))
    )


def recent_observations(t: Tbl, cfg: ReportConfig) -> DataFrame:
    """Every SPC sample of observation runs updated since the lookback cutoff.

    A run's last update is its end time, else the newest time its root token left a node since the
    cutoff; runs without one, or updated before the cutoff, drop out. Rows are labelled with the
    work week of the last update and carry the impact variables of runs that have a Level.
    """
    runs = W.observation_runs(t)
    runs = W.recent_runs(t, cfg, runs).filter(F.col("last_node_update") >= TC.ts_lit(cfg.cutoff))
    status = t["instance_status"].select("instance_id", "status")
    samples = W.observation_samples(t).join(_channels(t), "ch_id")
    # Of all history, only the tokens and variables of these runs are counted and pivoted.
    tokens = row_multiplicity(_of_runs(t["wf_token"], "processinstance_", runs), "processinstance_", "_tokens")
    variables = {"wf_variable": _of_runs(t["wf_variable"], "processinstance_", runs)}
    iv = W.pivot_variables_required(variables).withColumnRenamed("processinstance_", "instance_id")
    rows = (
        runs.join(status, "instance_id")
        .join(samples, "instance_id")
        .join(tokens.withColumnRenamed("processinstance_", "instance_id"), "instance_id", "left")
        .join(iv, "instance_id", "left")
    )
    rows = repeat_rows(rows, "_tokens")
    rows = join_calendar_range(rows, "last_node_update", t["mfg_week"], ("ww",))
    return rows.select(
        F.upper("cf_value_11").alias("area"),
        F.upper(F.col("ecap_area")).alias("ecap_area"),
        "ww",
        "template_name",
        "ch_id",
        "ch_name",
        "seq_num",
        F.col("exval_01").alias("design_id"),
        F.col("exval_12").alias("lot_id"),
        "parameter_name",
        F.col("exval_04").alias("step_name"),
        F.col("exval_07").alias("process_tool_name"),
        F.col("exval_08").alias("process_tool_type"),
        F.col("exval_11").alias("process_position"),
        F.col("exval_06").alias("process_step_name"),
        F.col("exval_10").alias("process_recipe"),
        C.instance_type("level", "template_name").alias("instance_type"),
        F.col("level").alias("impacted_level"),
        F.col("area").alias("impacting_area"),
        F.col("step").alias("impacting_step"),
        F.col("tool").alias("impacted_tool"),
        "dts_string",
        F.col("cf_value_09").alias("collection_type"),
        F.col("cf_value_10").alias("chart_type"),
        "instance_id",
        "status",
        "last_node_update",
        F.col("start_").alias("observation_start_time"),
    )


HISTORIC_COLUMNS = (
    "area", "ww", "ecap_template_name", "observation_end_time", "instance_id", "investigation_ecap_instance",
    "instance_type", "instance_subtype", "ch_id", "operator", "parameter_name", "process_tool_name",
    "process_position", "metro_tool_name", "lot_id", "design_id", "wafer_id", "special_flags",
    "process_step_name", "metro_step_name", "process_tool_type", "chart_type", "violations", "root_cause", "rc",
    *RC_FLAG_COLUMNS, *DISPOSITION_FLAG_COLUMNS, *BYPASS_FLAG_COLUMNS, *VISIT_FLAG_COLUMNS,
    "ecap_area", "impacted_level", "impacting_area", "impacting_step", "impacted_tool", "dts_string",
    "remeasure", "min_to_close",
)


def historic_review(t: Tbl, cfg: ReportConfig | None = None) -> DataFrame:
    """One row for every completed, non-disposition observation run that has a first sample of a known channel.

    Labelled with the work week of the run's start; no time limit. Of several operators the greatest
    name counts, of several rows of the first sample the greatest. Several child investigations are
    taken together: the newest id, and for every output the greatest value, so a flag is 1.00 if it is
    for any of them. Missing variables get defaults and the run's minutes to close are computed (-1
    without an end).
    """
    runs = W.observation_runs(t).filter(F.locate(DISPOSITION_MARKER, F.col("template_name")) == 0)
    status = t["instance_status"].filter(F.col("status") == COMPLETED_STATUS).select("instance_id")
    first = W.observation_samples(t).filter(F.col("seq_num") == 1).join(_channels(t), "ch_id")
    first = latest_per_key(first, ["instance_id"], ["ch_id"])
    operators = (
        t["wf_variable"]
        .filter(F.col("name_") == "operator")
        .groupBy(F.col("processinstance_").alias("instance_id"))
        .agg(F.max("stringvalue_").alias("_operator"))
    )
    iv = W.pivot_variables(t).withColumnRenamed("processinstance_", "instance_id").withColumnRenamed(
        "area", "impact_area"
    )
    kids = W.children_with_outputs(t).withColumnRenamed("parent_instance_id", "instance_id")
    kids = kids.groupBy("instance_id").agg(*[F.max(c).alias(c) for c in kids.columns if c != "instance_id"])
    rows = (
        runs.join(status, "instance_id")
        .join(first, "instance_id")
        .join(operators, "instance_id", "left")
        .join(iv, "instance_id", "left")
        .join(kids, "instance_id", "left")
    )
    rows = join_calendar_range(rows, "start_", t["mfg_week"], ("ww",))
    na = F.lit("NA")
    return rows.select(
        F.when(F.col("ecap_area").isNotNull(), X.strip_site_prefix("ecap_area"))
        .otherwise(F.col("channel_area"))
        .alias("area"),
        "ww",
        F.col("template_name").alias("ecap_template_name"),
        F.col("end_").alias("observation_end_time"),
        "instance_id",
        F.coalesce(F.col("child_instance_id"), F.lit(0).cast("bigint")).alias("investigation_ecap_instance"),
        C.instance_type("level", "template_name", with_disposition=False).alias("instance_type"),
        C.instance_subtype("level", "template_name").alias("instance_subtype"),
        "ch_id",
        F.coalesce(F.col("_operator"), F.lit("Not Assigned")).alias("operator"),
        "parameter_name",
        F.col("exval_07").alias("process_tool_name"),
        F.col("exval_11").alias("process_position"),
        F.col("exval_05").alias("metro_tool_name"),
        F.col("exval_12").alias("lot_id"),
        F.col("exval_01").alias("design_id"),
        F.col("daval_03").alias("wafer_id"),
        F.col("exval_14").alias("special_flags"),
        F.col("exval_06").alias("process_step_name"),
        F.col("exval_04").alias("metro_step_name"),
        F.col("exval_08").alias("process_tool_type"),
        F.col("cf_value_10").alias("chart_type"),
        X.clean_markup("violations").alias("violations"),
        F.coalesce(F.col("root_cause_found"), F.lit(0).cast("decimal(3,2)")).alias("root_cause"),
        F.coalesce(F.col("rc"), F.lit("No Root Cause Found")).alias("rc"),
        *[C.flag(c).alias(c) for c in RC_FLAG_COLUMNS],
        *[C.flag(c).alias(c) for c in DISPOSITION_FLAG_COLUMNS],
        *[C.flag(c).alias(c) for c in BYPASS_FLAG_COLUMNS],
        *[C.flag(c).alias(c) for c in VISIT_FLAG_COLUMNS],
        F.coalesce(F.col("ecap_area"), F.col("channel_area")).alias("ecap_area"),
        F.coalesce(F.col("level"), na).alias("impacted_level"),
        F.coalesce(F.col("impact_area"), na).alias("impacting_area"),
        F.coalesce(F.col("step"), na).alias("impacting_step"),
        F.coalesce(F.col("tool"), na).alias("impacted_tool"),
        F.coalesce(F.col("dts_string"), na).alias("dts_string"),
        C.flag("remeasure").alias("remeasure"),
        TC.minutes_to_close("start_", "end_").alias("min_to_close"),
    )


# ----------------------------------------------------------------------------- combined report

# The 13 keys on which recent and historic rows merge, as (historic name, recent name).
MERGE_KEYS = (
    ("ecap_template_name", "template_name"), ("area", "area"), ("ww", "ww"), ("ch_id", "ch_id"),
    ("parameter_name", "parameter_name"), ("process_tool_name", "process_tool_name"),
    ("process_position", "process_position"), ("lot_id", "lot_id"), ("design_id", "design_id"),
    ("process_step_name", "process_step_name"), ("process_tool_type", "process_tool_type"),
    ("instance_id", "instance_id"), ("ecap_area", "ecap_area"),
)
HISTORIC_ONLY = (
    "observation_end_time", "operator", "metro_tool_name", "wafer_id", "special_flags", "metro_step_name",
    "chart_type", "violations", "root_cause", "rc", *RC_FLAG_COLUMNS, "impacted_level", "impacting_area",
    "impacting_step", "impacted_tool", "dts_string", "remeasure", "min_to_close",
)
RECENT_ONLY = ("ch_name", "step_name", "process_recipe", "status", "observation_start_time")
COMBINED_COLUMNS = (
    "area", "ecap_area", "template_name", "ww", "ch_id", "ch_name", "design_id", "lot_id", "parameter_name",
    "step_name", "process_tool_name", "process_tool_type", "process_position", "process_step_name",
    "process_recipe", "instance_id", "status", "observation_start_time", "observation_end_time", "operator",
    "metro_tool_name", "wafer_id", "special_flags", "metro_step_name", "chart_type", "violations", "root_cause",
    "rc", *RC_FLAG_COLUMNS, "impacted_level", "impacting_area", "impacting_step", "impacted_tool", "dts_string",
    "remeasure", "min_to_close", "workstation",
)


def combined_report(recent: DataFrame, historic: DataFrame, tools: DataFrame) -> DataFrame:
    """Full outer merge of the diffusion rows of both reports, kept when the tool has a workstation.

    Historic rows of '%DF%' templates meet recent '%DF%' rows of status P, C or A on 13 keys with
    plain equality (a NULL key never matches, so only runs with a Level can merge). The merged tool
    name then finds its frame tool's workstation; rows repeat per workstation row of the tool.
    """
    hist_keys = [h for h, _ in MERGE_KEYS]
    rec_keys = [r for _, r in MERGE_KEYS]
    h = historic.filter(F.col("ecap_template_name").like(DIFFUSION_TEMPLATE)).select(*hist_keys, *HISTORIC_ONLY)
    d = recent.filter(
        F.col("template_name").like(DIFFUSION_TEMPLATE) & F.col("status").isin(list(COMBINED_RECENT_STATUSES))
    ).select(*rec_keys, *RECENT_ONLY)
    merged = full_outer_reconcile(h, d, hist_keys, rec_keys).withColumnRenamed("ecap_template_name", "template_name")
    frames = broadcast_if_small(tools.filter(F.col("workstation").isNotNull()).select(
        F.col("equip_id").alias("_tool"), "workstation"
    ))
    out = merged.join(frames, merged["process_tool_name"] == frames["_tool"], "inner")
    return out.select(*COMBINED_COLUMNS)


UNION_LAYOUT_TYPES = {
    "ch_id": T.LongType(),
    "instance_id": T.LongType(),
    "observation_start_time": T.TimestampNTZType(),
    "observation_end_time": T.TimestampNTZType(),
    "root_cause": T.DecimalType(3, 2),
    "remeasure": T.DecimalType(3, 2),
    "min_to_close": T.DoubleType(),
    **{c: T.DecimalType(3, 2) for c in RC_FLAG_COLUMNS},
}
UNION_COLUMNS = (
    "area", "recent_ecap_area", "template_name", "ch_id", "ch_name", "design_id", "lot_id", "parameter_name",
    "process_step_name", "process_tool_name", "process_tool_type", "process_position", "process_recipe",
    "instance_id", "status", "instance_type", "observation_start_time", "observation_end_time", "operator",
    "metro_tool_name", "wafer_id", "special_flags", "metro_step_name", "chart_type", "violations", "root_cause",
    "rc", *RC_FLAG_COLUMNS, "historic_ecap_area", "impacted_level", "impacting_area", "impacting_step",
    "impacted_tool", "dts_string", "remeasure", "min_to_close", "ww",
)
# Recent-report columns carried into the union; the others are NULL on the recent side.
_UNION_FROM_RECENT = {
    "area": "area", "recent_ecap_area": "ecap_area", "template_name": "template_name", "ch_id": "ch_id",
    "ch_name": "ch_name", "design_id": "design_id", "lot_id": "lot_id", "parameter_name": "parameter_name",
    "process_step_name": "process_step_name", "process_tool_name": "process_tool_name",
    "process_tool_type": "process_tool_type", "process_position": "process_position",
    "process_recipe": "process_recipe", "instance_id": "instance_id", "status": "status",
    "instance_type": "instance_type", "observation_start_time": "observation_start_time", "ww": "ww",
}
_UNION_FROM_HISTORIC = {
    "area": "area", "template_name": "ecap_template_name", "ch_id": "ch_id", "design_id": "design_id",
    "lot_id": "lot_id", "parameter_name": "parameter_name", "process_step_name": "process_step_name",
    "process_tool_name": "process_tool_name", "process_tool_type": "process_tool_type",
    "process_position": "process_position", "instance_id": "instance_id", "instance_type": "instance_type",
    "observation_end_time": "observation_end_time", "operator": "operator", "metro_tool_name": "metro_tool_name",
    "wafer_id": "wafer_id", "special_flags": "special_flags", "metro_step_name": "metro_step_name",
    "chart_type": "chart_type", "violations": "violations", "root_cause": "root_cause", "rc": "rc",
    **{c: c for c in RC_FLAG_COLUMNS}, "historic_ecap_area": "ecap_area", "impacted_level": "impacted_level",
    "impacting_area": "impacting_area", "impacting_step": "impacting_step", "impacted_tool": "impacted_tool",
    "dts_string": "dts_string", "remeasure": "remeasure", "min_to_close": "min_to_close", "ww": "ww",
}


def observation_union(recent: DataFrame, historic: DataFrame) -> DataFrame:
    """Both reports in one 43-column layout, missing columns NULL, exact duplicate rows removed.

    The recent side leaves chart type, impact columns and DTS string NULL even though it has them;
    the two eCAP-area columns stay apart as ``recent_ecap_area`` and ``historic_ecap_area``.
    """

    def layout(mapping):
        return [(c, UNION_LAYOUT_TYPES.get(c, T.StringType()), mapping.get(c)) for c in UNION_COLUMNS]

    return union_distinct([align(recent, layout(_UNION_FROM_RECENT)), align(historic, layout(_UNION_FROM_HISTORIC))])
