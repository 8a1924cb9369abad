"""Job entry points: each takes a Spark session and the folder of a source export.

A source export is a folder of Parquet files named after the source tables. Reports over an export
are computed as of the export's snapshot time (see ``sources.tables.sources_as_of``) unless the
session sets ``spark.waferline.asOf``; the equipment reports use the facility in
``spark.waferline.facilityOid`` or the main site. Every function returns a lazy DataFrame (the
writing jobs return what they wrote, read back).
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from waferline.config import MAIN_FACILITY_OID, ReportConfig
from waferline.plans import alarms as A
from waferline.plans import analytics as N
from waferline.plans import equipment as E
from waferline.plans.event_store import store_events, with_stored_events
from waferline.plans import observations as O
from waferline.plans import past_cases as C
from waferline.plans import process as P
from waferline.plans import run_store as R
from waferline.plans import tool_states as S
from waferline.plans import workflow as W
from waferline.session import apply_report_conf, output_root
from waferline.sources.tables import Tables, sources_as_of


def open_sources(spark: SparkSession, source_dir: str) -> tuple[Tables, ReportConfig]:
    """The export's tables and the report parameters for it."""
    apply_report_conf(spark)
    t = Tables(spark, source_dir)
    if spark.conf.get("spark.waferline.readEventStore", "false") == "true":
        t = with_stored_events(spark, t, _output(spark, source_dir, "events"))
    if spark.conf.get("spark.waferline.readRunStore", "false") == "true":
        t = R.with_stored_runs(spark, t, _output(spark, source_dir, "runs"))
    facility = spark.conf.get("spark.waferline.facilityOid", None) or MAIN_FACILITY_OID
    cfg = ReportConfig(as_of=sources_as_of(spark, t), facility_oid=facility)
    return t, cfg


def _tables(spark: SparkSession, source_dir: str) -> Tables:
    apply_report_conf(spark)
    return Tables(spark, source_dir)


# ----------------------------------------------------------------------------- reports


def recent_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    t, cfg = open_sources(spark, source_dir)
    return O.recent_observations(t, cfg)


def historic_review(spark: SparkSession, source_dir: str) -> DataFrame:
    t, cfg = open_sources(spark, source_dir)
    return O.historic_review(t, cfg)


def equipment_status(spark: SparkSession, source_dir: str) -> DataFrame:
    t, cfg = open_sources(spark, source_dir)
    return E.equipment_status(t, cfg)


def tool_workstations(spark: SparkSession, source_dir: str) -> DataFrame:
    t, cfg = open_sources(spark, source_dir)
    return E.tool_workstations(E.equipment_status(t, cfg))


def combined_from_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The combined report built in one plan straight from the source tables."""
    t, cfg = open_sources(spark, source_dir)
    return O.combined_report(
        O.recent_observations(t, cfg), O.historic_review(t, cfg), E.tool_workstations(E.equipment_status(t, cfg))
    )


def combined_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The combined report over the published recent, historic and workstation views."""
    from waferline.plans.publish import publish_report_views

    t, cfg = open_sources(spark, source_dir)
    views = publish_report_views(spark, t, cfg)
    return spark.table(views["combined_report"])


def observation_union(spark: SparkSession, source_dir: str) -> DataFrame:
    t, cfg = open_sources(spark, source_dir)
    return O.observation_union(O.recent_observations(t, cfg), O.historic_review(t, cfg))


def workstation_alarm_map(spark: SparkSession, source_dir: str) -> DataFrame:
    t, cfg = open_sources(spark, source_dir)
    combined = O.combined_report(
        O.recent_observations(t, cfg), O.historic_review(t, cfg), E.tool_workstations(E.equipment_status(t, cfg))
    )
    return A.workstation_alarm_map(combined, t)


def tool_alarms(spark: SparkSession, source_dir: str) -> DataFrame:
    t, cfg = open_sources(spark, source_dir)
    return A.tool_alarms(t, cfg)


def alarm_trailing_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    t, cfg = open_sources(spark, source_dir)
    return A.alarm_trailing_hour(t, cfg)


# ----------------------------------------------------------------------------- workflow operators


def pivot_variables(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.pivot_variables(_tables(spark, source_dir))


def pivot_variables_required(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.pivot_variables_required(_tables(spark, source_dir))


def pivot_root_cause(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.pivot_root_cause(_tables(spark, source_dir))


def pivot_visit_bypass(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.pivot_visit_bypass(_tables(spark, source_dir))


def agg_root_cause_found(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.agg_root_cause_found(_tables(spark, source_dir))


def agg_time_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    t, cfg = open_sources(spark, source_dir)
    return W.agg_time_bounds(t, cfg)


def window_latest_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest node-leave row per token since the recent-report cutoff."""
    t, cfg = open_sources(spark, source_dir)
    return W.window_latest_per_key(t, cfg.cutoff)


def join_latest_row(spark: SparkSession, source_dir: str) -> DataFrame:
    t, cfg = open_sources(spark, source_dir)
    return W.join_latest_row(t, cfg)


def join_milestone(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.join_milestone(_tables(spark, source_dir))


def join_parent_child(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.join_parent_child(_tables(spark, source_dir))


def join_calendar_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.join_calendar_range_runs(_tables(spark, source_dir))


def join_interval_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    t, cfg = open_sources(spark, source_dir)
    return W.join_interval_overlap_weeks(t, cfg)


def instance_status_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.instance_status_reconcile(_tables(spark, source_dir))


def classify_instance_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.classify_instance_type(_tables(spark, source_dir))


def classify_instance_subtype(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.classify_instance_subtype(_tables(spark, source_dir))


def strip_site_prefix(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.strip_site_prefix(_tables(spark, source_dir))


def minutes_to_close(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.minutes_to_close(_tables(spark, source_dir))


def clean_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.clean_violations(_tables(spark, source_dir))


def variable_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.variable_conflicts(_tables(spark, source_dir))


def work_week_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.work_week_check(_tables(spark, source_dir))


# ----------------------------------------------------------------------------- equipment


def resolve_actor(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.resolve_actor(_tables(spark, source_dir))


def hours_in_state_legacy(spark: SparkSession, source_dir: str) -> DataFrame:
    t, cfg = open_sources(spark, source_dir)
    return E.hours_in_state_legacy(t, cfg)


def equipment_state_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.equipment_state_counts(_tables(spark, source_dir))


def equipment_snapshot_flatten(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the flat equipment tables of this run and return the tool assignments."""
    folder = os.path.join(_output(spark, source_dir, "equipment"), f"run-{uuid.uuid4().hex}")
    return E.write_equipment_tables(spark, _tables(spark, source_dir), folder)


# ----------------------------------------------------------------------------- alarms


def alarm_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.alarm_fields(_tables(spark, source_dir))


def alarm_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.alarm_daily_summary(_tables(spark, source_dir))


def alarm_top_tools_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.alarm_top_tools(_tables(spark, source_dir))


def alarm_distinct_lots_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.alarm_distinct_lots(_tables(spark, source_dir))


def alarm_storm_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.alarm_storm_sessions(_tables(spark, source_dir))


def alarm_observation_link(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.alarm_observation_link(_tables(spark, source_dir))


def alarm_patterns_before_excursions(spark: SparkSession, source_dir: str) -> DataFrame:
    from waferline.plans.alarm_patterns import alarm_patterns_before_excursions as patterns

    return patterns(_tables(spark, source_dir))


# ----------------------------------------------------------------------------- analytics


def weekly_observation_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return N.weekly_observation_counts(_tables(spark, source_dir))


def root_cause_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return N.root_cause_rate(_tables(spark, source_dir))


def close_time_by_area_week(spark: SparkSession, source_dir: str) -> DataFrame:
    return N.close_time_by_area_week(_tables(spark, source_dir))


def open_observation_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    t, cfg = open_sources(spark, source_dir)
    return N.open_observation_backlog(t, cfg)


def tool_observation_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return N.tool_observation_ranking(_tables(spark, source_dir))


def channel_violation_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return N.channel_violation_counts(_tables(spark, source_dir))


def channel_excursion_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return N.channel_excursion_trend(_tables(spark, source_dir))


def source_link_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    from waferline.plans.links import source_link_audit as audit

    return audit(_tables(spark, source_dir))


def orphan_reference_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    from waferline.plans.links import orphan_reference_repair as repair

    return repair(_tables(spark, source_dir))


def excursion_commonality(spark: SparkSession, source_dir: str) -> DataFrame:
    from waferline.plans.commonality import excursion_commonality as common

    return common(_tables(spark, source_dir))


def operator_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    return N.operator_workload(_tables(spark, source_dir))


def chronic_tools(spark: SparkSession, source_dir: str) -> DataFrame:
    return N.chronic_tools(_tables(spark, source_dir))


def lot_repeat_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    return N.lot_repeat_observations(_tables(spark, source_dir))


def investigation_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    return N.investigation_duration(_tables(spark, source_dir))


def close_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return N.close_time_quantiles(_tables(spark, source_dir))


def lot_tool_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return N.lot_tool_components(_tables(spark, source_dir))


def channel_drift_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    from waferline.plans import drift

    return drift.channel_drift_scores(_tables(spark, source_dir))


def close_time_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    from waferline.plans import survival

    return survival.close_time_survival(*open_sources(spark, source_dir))


def root_cause_recurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.root_cause_recurrence(_tables(spark, source_dir))


def similar_past_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.similar_past_cases(_tables(spark, source_dir))


# ----------------------------------------------------------------------------- tool states


def tool_downtime_weeks(spark: SparkSession, source_dir: str) -> DataFrame:
    t, cfg = open_sources(spark, source_dir)
    return S.tool_downtime_weeks(t, cfg)


def tool_reliability(spark: SparkSession, source_dir: str) -> DataFrame:
    t, cfg = open_sources(spark, source_dir)
    return S.tool_reliability(t, cfg)


def alarm_storm_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.alarm_storm_recovery(_tables(spark, source_dir))


# ----------------------------------------------------------------------------- process mining


def node_dwell_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.node_dwell_times(_tables(spark, source_dir))


def process_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.process_variants(_tables(spark, source_dir))


def stuck_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    t, cfg = open_sources(spark, source_dir)
    return P.stuck_tokens(t, cfg)


# ----------------------------------------------------------------------------- investigations and models


def investigation_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.investigation_flags(_tables(spark, source_dir))


def root_cause_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    from waferline.plans import models

    return models.root_cause_likelihood(_tables(spark, source_dir))


def close_time_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    from waferline.plans import models

    return models.close_time_forecast(_tables(spark, source_dir))


# ----------------------------------------------------------------------------- writing jobs
#
# These write under the session's output folder (``spark.waferline.outputDir``, else a folder under
# the shared checkpoint folder), in a folder of their own per source export, and return what they
# wrote, read back. Repeated runs over one export update its tables; another export's tables are
# kept apart.


def _export_name(source_dir: str) -> str:
    source = os.path.abspath(source_dir).rstrip("/")
    return f"{os.path.basename(source)}-{hashlib.sha1(source.encode()).hexdigest()[:10]}"


def _output(spark: SparkSession, source_dir: str, name: str) -> str:
    return os.path.join(output_root(spark), _export_name(source_dir), name)


def load_workflow_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    from waferline.plans.loading import load_workflow_tables as load

    apply_report_conf(spark)
    return load(spark, source_dir, _output(spark, source_dir, "load"))


def daily_event_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the workflow log and the alarm feed by day. The reports of a session that sets
    ``spark.waferline.readEventStore`` to ``true`` read them from there."""
    t = _tables(spark, source_dir)
    return store_events(spark, t, _output(spark, source_dir, "events"))


def run_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the tables that describe a run by run id, in ``spark.waferline.runBuckets`` buckets, else as many as a
    shuffle has partitions. The reports of a session that sets ``spark.waferline.readRunStore`` to ``true`` read them from there."""
    t = _tables(spark, source_dir)
    buckets = spark.conf.get("spark.waferline.runBuckets", None) or spark.conf.get("spark.sql.shuffle.partitions")
    return R.stored_run_counts(R.store_runs(spark, t, _output(spark, source_dir, "runs"), int(buckets)))


def load_alarm_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the export's alarm feed into the alarm table (idempotent: rerunning changes nothing)."""
    from waferline.plans.loading import merge_alarm_batch

    t = _tables(spark, source_dir)
    return merge_alarm_batch(spark, t["alarm_history"], _output(spark, source_dir, "alarm_feed"))


def alarm_sketch_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store daily summaries of each tool's alarms, and answer from them for the 28 days up to each day."""
    from waferline.plans.alarm_sketches import store_alarm_summaries, trailing_answers

    return trailing_answers(store_alarm_summaries(spark, _tables(spark, source_dir), _output(spark, source_dir, "alarm_summaries")))


def historic_review_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    from waferline.plans.refresh import merge_historic_review

    t, cfg = open_sources(spark, source_dir)
    return merge_historic_review(spark, t, cfg, _output(spark, source_dir, "historic_review"))


def recent_observations_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    from waferline.plans.refresh import write_recent_snapshot

    t, cfg = open_sources(spark, source_dir)
    return write_recent_snapshot(spark, t, cfg, _output(spark, source_dir, "recent_observations_snapshot"))


def combined_report_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the reports as tables of a catalog database of the export's own."""
    from waferline.plans.refresh import refresh_reports

    t, cfg = open_sources(spark, source_dir)
    database = "quality_reports_" + re.sub(r"\W", "_", _export_name(source_dir)).lower()
    return refresh_reports(spark, t, cfg, _output(spark, source_dir, "reports"), database)


def report_views_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish every report as a view over the source views; returns each view's row count."""
    from waferline.plans.publish import publish_report_views
    from waferline.sources.sinks import row_counts

    t, cfg = open_sources(spark, source_dir)
    views = publish_report_views(spark, t, cfg)
    return row_counts({v: spark.table(v) for v in views.values()}, "view_name")
