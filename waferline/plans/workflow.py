"""Building blocks over the workflow-engine and quality-application tables.

Every function takes ``t``, a mapping from source-table name to DataFrame (see
``waferline.sources.Tables``), and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferline.config import (
    COMPLETED_STATUS,
    INVESTIGATION_TEMPLATE,
    OBSERVATION_TEMPLATE,
    ReportConfig,
)
from waferline.functions import classify as C
from waferline.functions import text as X
from waferline.functions import timecalc as TC
from waferline.operators.calendar import join_calendar_range, join_interval_overlap
from waferline.operators.core import (
    broadcast_if_small,
    full_outer_reconcile,
    latest_per_key,
    pivot_greatest,
)
from waferline.plans.event_store import on_days

Tbl = Mapping[str, DataFrame]

# Run variables pivoted by the reports, in output order, with their output column names.
VARIABLE_NAMES = ("eCAP_Area", "Level", "Area", "Step", "Tool", "DTSString", "Remeasure")
VARIABLE_COLUMNS = ("ecap_area", "level", "area", "step", "tool", "dts_string", "remeasure")
# Investigation outputs: root-cause and disposition names, then visit and bypass names.
ROOT_CAUSE_NAMES = (
    "RC", "RC_Charting", "RC_Equip", "RC_Incoming", "RC_Metro", "RC_Process", "RC_None", "RC_SWR",
    "RQDR", "DQDR", "CQDR", "SQDR",
)
VISIT_BYPASS_NAMES = (
    "Charting_Visit", "Equip_Visit", "Incoming_Visit", "Metro_Visit", "Process_Visit", "SWR_Visit",
    "Bypass_Metric", "Bypass_Metro_Metric",
)
MILESTONE_NODE = "Investigation_Start"


def lower_names(names) -> tuple[str, ...]:
    return tuple(n.lower() for n in names)


# ----------------------------------------------------------------------------- templates and runs


def templates(t: Tbl, pattern: str | None = None) -> DataFrame:
    """Workflow templates (id, name), optionally those whose name is LIKE ``pattern``."""
    d = t["wf_definition"].select(F.col("id_").alias("template_id"), F.col("name_").alias("template_name"))
    if pattern is not None:
        d = d.filter(F.col("template_name").like(pattern))
    return broadcast_if_small(d)


def runs_with_template(t: Tbl, pattern: str | None = OBSERVATION_TEMPLATE) -> DataFrame:
    """Workflow runs joined with their template; with a pattern, only runs of matching templates."""
    i = t["wf_instance"].select(
        F.col("id_").alias("instance_id"), "processdefinition_", "roottoken_", "start_", "end_"
    )
    d = templates(t, pattern)
    how = "inner" if pattern is not None else "left"
    return i.join(d, i["processdefinition_"] == d["template_id"], how).drop("template_id")


def observation_runs(t: Tbl) -> DataFrame:
    """Runs of observation templates (name LIKE 'F10%_Observation%', case-sensitive)."""
    return runs_with_template(t, OBSERVATION_TEMPLATE)


def template_nodes(t: Tbl) -> DataFrame:
    """One row per node of every template: node id, name, class and owning template."""
    d = t["wf_definition"]
    return d.select(F.col("id_").alias("template_id"), F.explode("nodes").alias("n")).select(
        F.col("n.id_").alias("node_id"),
        F.col("n.name_").alias("node_name"),
        F.col("n.class_").alias("node_class"),
        "template_id",
    )


def week_label_of_start(t: Tbl, runs: DataFrame, ts_col: str = "start_", keep=("ww",)) -> DataFrame:
    return join_calendar_range(runs, ts_col, t["mfg_week"], keep)


# ----------------------------------------------------------------------------- pivots


def pivot_variables(t: Tbl) -> DataFrame:
    """Seven run variables as columns, each the greatest text value of its name."""
    return pivot_greatest(
        t["wf_variable"], "processinstance_", "name_", "stringvalue_", VARIABLE_NAMES, VARIABLE_COLUMNS
    )


def pivot_variables_required(t: Tbl) -> DataFrame:
    """Six-variable pivot (no Remeasure) of runs that carry a Level (impact-assessed runs)."""
    return pivot_greatest(
        t["wf_variable"], "processinstance_", "name_", "stringvalue_", VARIABLE_NAMES[:6], VARIABLE_COLUMNS[:6]
    ).filter(F.col("level").isNotNull())


def pivot_root_cause(t: Tbl) -> DataFrame:
    return pivot_greatest(
        t["output_param"], "instance_id", "parameter_name", "parameter_value", ROOT_CAUSE_NAMES,
        lower_names(ROOT_CAUSE_NAMES),
    )


def pivot_visit_bypass(t: Tbl) -> DataFrame:
    return pivot_greatest(
        t["output_param"], "instance_id", "parameter_name", "parameter_value", VISIT_BYPASS_NAMES,
        lower_names(VISIT_BYPASS_NAMES),
    )


def pivot_outputs(t: Tbl) -> DataFrame:
    """Both output pivots fused into one 20-column aggregate: one scan and one shuffle of the outputs."""
    names = ROOT_CAUSE_NAMES + VISIT_BYPASS_NAMES
    return pivot_greatest(
        t["output_param"], "instance_id", "parameter_name", "parameter_value", names, lower_names(names)
    )


def strip_site_prefix(t: Tbl) -> DataFrame:
    """Per run, the greatest eCAP_Area value and the area name after its site prefix."""
    v = t["wf_variable"].filter((F.col("name_") == "eCAP_Area") & F.col("stringvalue_").isNotNull())
    g = v.groupBy("processinstance_").agg(F.max("stringvalue_").alias("ecap_area"))
    return g.select("processinstance_", "ecap_area", X.strip_site_prefix("ecap_area").alias("area"))


def variable_conflicts(t: Tbl) -> DataFrame:
    """(run, variable name) groups holding two or more distinct non-NULL values."""
    v = t["wf_variable"].filter(F.col("stringvalue_").isNotNull())
    g = v.groupBy("processinstance_", "name_").agg(
        F.countDistinct("stringvalue_").alias("distinct_values"),
        F.min("stringvalue_").alias("least_value"),
        F.max("stringvalue_").alias("greatest_value"),
    )
    return g.filter(F.col("distinct_values") >= 2)


# ----------------------------------------------------------------------------- investigations


def agg_root_cause_found(t: Tbl) -> DataFrame:
    """Completed investigations with RC% outputs: parent, id and whether any RC% value is set.

    1.00 for any non-NULL value, even 'false' or empty; 0.00 when all are NULL.
    """
    rc = (
        t["output_param"]
        .filter(F.col("parameter_name").like("RC%"))
        .groupBy("instance_id")
        .agg((F.count("parameter_value") > 0).alias("_found"))
    )
    status = t["instance_status"].filter(F.col("status") == COMPLETED_STATUS).select("instance_id", "parent_instance_id")
    inv = runs_with_template(t, INVESTIGATION_TEMPLATE).select("instance_id")
    out = status.join(inv, "instance_id").join(rc, "instance_id")
    return out.select(
        "parent_instance_id",
        "instance_id",
        F.when(F.col("_found"), F.lit(1)).otherwise(F.lit(0)).cast("decimal(3,2)").alias("root_cause_found"),
    )


def investigation_flags(t: Tbl) -> DataFrame:
    """Per investigation with any of the twenty named outputs: the root-cause text and nineteen
    1.00/0.00 flags (1.00 only for the greatest value being exactly 'true')."""
    out = pivot_outputs(t)
    names = lower_names(ROOT_CAUSE_NAMES + VISIT_BYPASS_NAMES)
    return out.select(
        "instance_id",
        F.coalesce(F.col("rc"), F.lit("No Root Cause Found")).alias("rc"),
        *[C.flag(n).alias(n) for n in names if n != "rc"],
    )


def children_with_outputs(t: Tbl) -> DataFrame:
    """Qualifying child investigations with their pivoted outputs, keyed by parent id.

    Outputs are joined on the child's id before anything meets the parent runs.
    """
    kids = agg_root_cause_found(t).withColumnRenamed("instance_id", "child_instance_id")
    outs = pivot_outputs(t).withColumnRenamed("instance_id", "child_instance_id")
    return kids.join(outs, "child_instance_id", "left")


def join_parent_child(t: Tbl) -> DataFrame:
    """Every run with each of its qualifying child investigations (one NULL row if none)."""
    runs = t["wf_instance"].select(F.col("id_").alias("instance_id"))
    kids = children_with_outputs(t)
    out = runs.join(kids, runs["instance_id"] == kids["parent_instance_id"], "left")
    names = lower_names(ROOT_CAUSE_NAMES + VISIT_BYPASS_NAMES)
    return out.select("instance_id", "child_instance_id", "root_cause_found", *names)


def join_milestone(t: Tbl) -> DataFrame:
    """Each time a run's root token left its own template's Investigation_Start node."""
    nodes = broadcast_if_small(
        template_nodes(t).filter(F.col("node_name") == MILESTONE_NODE).select("node_id", "template_id")
    )
    log = t["wf_log"].select("token_", "node_", "leave_")
    visits = log.join(nodes, log["node_"] == nodes["node_id"])
    runs = t["wf_instance"].select(F.col("id_").alias("instance_id"), "processdefinition_", "roottoken_")
    out = runs.join(
        visits,
        (runs["roottoken_"] == visits["token_"]) & (runs["processdefinition_"] == visits["template_id"]),
    )
    return out.select("instance_id", F.col("leave_").alias("investigation_start_time"))


# ----------------------------------------------------------------------------- log and update times


def latest_leave_per_token(t: Tbl, cutoff: dt.datetime) -> DataFrame:
    """Greatest ``leave_`` at or after ``cutoff`` per token; a log stored by day is read from that day on."""
    log = on_days(t["wf_log"], cutoff).filter(F.col("leave_") >= TC.ts_lit(cutoff))
    return log.groupBy("token_").agg(F.max("leave_").alias("latest_leave"))


def window_latest_per_key(t: Tbl, cutoff: dt.datetime) -> DataFrame:
    """Newest node-leave row of every token since ``cutoff``; ties go to the greatest id."""
    log = on_days(t["wf_log"], cutoff).filter(F.col("leave_") >= TC.ts_lit(cutoff))
    return latest_per_key(log, ["token_"], ["leave_", "id_"])


def join_latest_row(t: Tbl, cfg: ReportConfig) -> DataFrame:
    """Every run with its root token's newest recent leave time and its last-update time."""
    runs = t["wf_instance"].select(F.col("id_").alias("instance_id"), "roottoken_", "end_")
    latest = latest_leave_per_token(t, cfg.cutoff)
    out = runs.join(latest, runs["roottoken_"] == latest["token_"], "left")
    return out.select(
        "instance_id", "latest_leave", F.coalesce(F.col("end_"), F.col("latest_leave")).alias("last_update")
    )


def recent_runs(t: Tbl, cfg: ReportConfig, runs: DataFrame) -> DataFrame:
    """Attach ``last_node_update`` = end, else the root token's newest leave since the cutoff.

    Only open runs need the log, so only they are rearranged by token.
    """
    latest = latest_leave_per_token(t, cfg.cutoff)
    unended = runs.filter(F.col("end_").isNull()).select(F.col("instance_id").alias("_run"), "roottoken_")
    unended = unended.join(latest, unended["roottoken_"] == latest["token_"]).select("_run", "latest_leave")
    out = runs.join(unended, runs["instance_id"] == unended["_run"], "left")
    return out.withColumn("last_node_update", F.coalesce(F.col("end_"), F.col("latest_leave"))).drop("_run", "latest_leave")


def observation_samples(t: Tbl) -> DataFrame:
    """SPC samples of non-test product families (a NULL family is kept)."""
    s = t["spc_sample"]
    return s.filter(~F.col("exval_00").eqNullSafe(F.lit("ECAP")))


def agg_time_bounds(t: Tbl, cfg: ReportConfig) -> DataFrame:
    """Earliest and latest last-update time of observation runs with a status row and a non-test
    sample; one row, NULLs when there are none."""
    runs = observation_runs(t).select("instance_id", "roottoken_", "end_")
    status = t["instance_status"].select("instance_id").distinct()
    samples = observation_samples(t).select("instance_id").distinct()
    runs = runs.join(status, "instance_id", "left_semi").join(samples, "instance_id", "left_semi")
    runs = recent_runs(t, cfg, runs)
    return runs.agg(F.min("last_node_update").alias("min_update"), F.max("last_node_update").alias("max_update"))


def join_interval_overlap_weeks(t: Tbl, cfg: ReportConfig) -> DataFrame:
    return join_interval_overlap(t["mfg_week"], agg_time_bounds(t, cfg))


def join_calendar_range_runs(t: Tbl) -> DataFrame:
    """Every run labelled with each work week containing its start."""
    runs = t["wf_instance"].select(F.col("id_").alias("instance_id"), "start_")
    out = join_calendar_range(runs, "start_", t["mfg_week"], ("mfg_ww_seq_no", "ww"))
    return out.select("instance_id", "mfg_ww_seq_no", "ww")


# ----------------------------------------------------------------------------- classification


def classify_instance_type(t: Tbl) -> DataFrame:
    runs = observation_runs(t).select("instance_id", "template_name")
    level = (
        t["wf_variable"]
        .filter((F.col("name_") == "Level") & F.col("stringvalue_").isNotNull())
        .select(F.col("processinstance_").alias("instance_id"))
        .distinct()
        .withColumn("_has_level", F.lit(True))
    )
    out = runs.join(level, "instance_id", "left")
    return out.select(
        "instance_id",
        "template_name",
        C.instance_type(F.when(F.col("_has_level"), F.lit("L")), F.col("template_name")).alias("instance_type"),
    )


def run_levels(t: Tbl) -> DataFrame:
    return (
        t["wf_variable"]
        .filter(F.col("name_") == "Level")
        .groupBy(F.col("processinstance_").alias("instance_id"))
        .agg(F.max("stringvalue_").alias("level"))
    )


def classify_instance_subtype(t: Tbl) -> DataFrame:
    runs = observation_runs(t).select("instance_id", "template_name")
    out = runs.join(run_levels(t), "instance_id", "left")
    return out.select(
        "instance_id", "template_name", "level", C.instance_subtype("level", "template_name").alias("instance_subtype")
    )


# ----------------------------------------------------------------------------- simple row reports


def minutes_to_close(t: Tbl) -> DataFrame:
    i = t["wf_instance"]
    return i.select(F.col("id_").alias("instance_id"), TC.minutes_to_close("start_", "end_").alias("min_to_close"))


def clean_violations(t: Tbl) -> DataFrame:
    s = t["spc_sample"]
    return s.select("instance_id", "seq_num", X.clean_markup("violations").alias("violations"))


def instance_status_reconcile(t: Tbl) -> DataFrame:
    """Full outer match of workflow runs with the status table, flagging which side has each id."""
    wf = t["wf_instance"].select(F.col("id_").alias("instance_id"), "start_", "end_", F.lit(True).alias("_wf"))
    st = t["instance_status"].select("instance_id", "status", "parent_instance_id", F.lit(True).alias("_st"))
    out = full_outer_reconcile(wf, st, ["instance_id"])
    return out.select(
        "instance_id",
        F.coalesce(F.col("_wf"), F.lit(False)).alias("in_workflow"),
        F.coalesce(F.col("_st"), F.lit(False)).alias("in_status"),
        "status",
        "parent_instance_id",
        "start_",
        "end_",
    )


def work_week_check(t: Tbl) -> DataFrame:
    """Weeks that are empty, overlap the next week or leave a gap before it.

    The calendar is small and fixed, but the window still needs no single ordering key per group:
    it orders the whole calendar, which holds one row per week.
    """
    from pyspark.sql import Window

    w = t["mfg_week"].select("mfg_ww_seq_no", "mfg_ww_begin_datetime", "mfg_ww_end_datetime")
    order = Window.orderBy("mfg_ww_begin_datetime", "mfg_ww_seq_no")
    w = w.withColumn("_next_begin", F.lead("mfg_ww_begin_datetime").over(order)).withColumn(
        "_next_seq", F.lead("mfg_ww_seq_no").over(order)
    )
    end, begin, nb = F.col("mfg_ww_end_datetime"), F.col("mfg_ww_begin_datetime"), F.col("_next_begin")
    problems = F.array(
        F.when(end <= begin, F.struct(F.lit("empty").alias("problem"), F.lit(None).cast("bigint").alias("next_seq_no"))),
        F.when(nb < end, F.struct(F.lit("overlap").alias("problem"), F.col("_next_seq").alias("next_seq_no"))),
        F.when(nb > end, F.struct(F.lit("gap").alias("problem"), F.col("_next_seq").alias("next_seq_no"))),
    )
    out = w.select("mfg_ww_seq_no", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("p"))
    return out.select("mfg_ww_seq_no", F.col("p.problem").alias("problem"), F.col("p.next_seq_no").alias("next_seq_no"))
