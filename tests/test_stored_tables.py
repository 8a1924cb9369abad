"""Stored tables while their source changes between runs, and when a write stops half-way."""

import datetime as dt
import os
import re

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from compare import session_settings
from waferline.plans.alarms import alarm_trailing_hour
from waferline.plans.equipment import equipment_status, tool_workstations, write_equipment_tables
from waferline.plans.event_store import store_events, stored_days, with_stored_events
from waferline.plans.loading import merge_alarm_batch
from waferline.plans.observations import combined_report, historic_review, recent_observations
from waferline.plans.workflow import latest_leave_per_token
from waferline.plans.review_deltas import RUN_TABLES, stored_report, update_by_run
from waferline.plans.run_store import RUN_KEYS, store_runs, with_stored_runs
from waferline.sources import sinks
from waferline.sources.tables import Tables, publish_view
from waferline.streaming.tokens import add_positions, newest_leave_per_token, read_positions


@pytest.fixture()
def tables(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.001"))


def _rows(df, columns):
    return sorted(map(str, df.select(*columns).collect()))


def test_stopped_write_changes_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    sinks.replace_partitions(spark.createDataFrame([(1, "a"), (2, "b")], "v long, p string"), path, "p")
    with monkeypatch.context() as m:
        m.setattr(sinks, "_current", lambda *_: 1 / 0)  # stops after the rows, before the listing
        with pytest.raises(ZeroDivisionError):
            sinks.replace_partitions(spark.createDataFrame([(9, "a")], "v long, p string"), path, "p")
    assert _rows(sinks.read_partitions(spark, path), ["v", "p"]) == ["Row(v=1, p='a')", "Row(v=2, p='b')"]
    sinks.replace_partitions(spark.createDataFrame([(3, "a")], "v long, p string"), path, "p", emptied=["b"])
    assert _rows(sinks.read_partitions(spark, path), ["v", "p"]) == ["Row(v=3, p='a')"]


def test_alarm_batches_in_any_order(spark, tables, tmp_path):
    feed, path = tables["alarm_history"], str(tmp_path / "alarms")
    parts = feed.randomSplit([1.0, 1.0, 1.0], 3)
    for part in (parts[2], parts[0], parts[2], parts[1]):
        found = merge_alarm_batch(spark, part, path)
    assert _rows(found, ["alarm_id"]) == _rows(feed.dropDuplicates(["alarm_id"]), ["alarm_id"])


def test_equipment_tables_are_written_flat(spark, tables, tmp_path):
    found = write_equipment_tables(spark, tables, str(tmp_path / "equipment"))
    source = tables["equipment_snapshot"]
    entries = source.select(F.sum(F.greatest(F.coalesce(F.size("workstations"), F.lit(0)), F.lit(1)))).first()[0]
    notes = source.select(F.sum(F.coalesce(F.size("event_notes"), F.lit(0)))).first()[0]
    written = {name: spark.read.parquet(str(tmp_path / "equipment" / name)).count() for name in ("tools", "assignments", "notes")}
    assert written == {"tools": source.count(), "assignments": entries, "notes": notes}
    assert found.count() == entries


def test_event_store_follows_its_source(spark, tables, tmp_path):
    path, log = str(tmp_path / "events"), tables["wf_log"]
    store_events(spark, tables, path)
    # One day loses a row, another gains repeated rows, and some rows lose their time.
    changed = log.filter(F.col("id_") != log.agg(F.min("id_")).first()[0]).unionByName(log.orderBy(F.desc("id_")).limit(3))
    changed = changed.withColumn("leave_", F.when(F.col("id_") % 97 != 0, F.col("leave_")))
    for source in (changed, changed, log):
        store_events(spark, tables.with_frames(wf_log=source), path)
        assert _rows(with_stored_events(spark, tables, path)["wf_log"], log.columns) == _rows(source, log.columns)


def test_events_not_stored_yet_come_from_their_source(spark, tables, cfg, tmp_path):
    unstored = with_stored_events(spark, tables, str(tmp_path / "none"))
    for report in (alarm_trailing_hour, lambda t, c: latest_leave_per_token(t, c.cutoff)):
        found, want = report(unstored, cfg), report(tables, cfg)
        assert _rows(found, want.columns) == _rows(want, want.columns) != []
    assert stored_days(spark, tables, str(tmp_path / "none")).count() == 0


def test_recent_reports_read_only_their_days(spark, tables, cfg, tmp_path):
    store_events(spark, tables, str(tmp_path))
    stored = with_stored_events(spark, tables, str(tmp_path))
    for report in (alarm_trailing_hour, lambda t, c: latest_leave_per_token(t, c.cutoff)):
        found = report(stored, cfg)
        assert _rows(found, found.columns) == _rows(report(tables, cfg), found.columns)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"PartitionFilters: \[[^]]*event_day[^]]* >= ", plan)


def test_run_store_follows_its_source(spark, tables, tmp_path):
    path, variables = str(tmp_path / "runs"), tables["wf_variable"]
    store_runs(spark, tables, path, 4)
    changed = variables.filter(F.col("id_") % 5 != 0).unionByName(variables.orderBy("id_").limit(3))
    # A value that moves to another column changes a row, too.
    changed = changed.withColumn("name_", F.when(F.col("id_") % 7 != 0, F.col("name_")))
    for source in (changed, changed, variables.limit(0), variables):
        store_runs(spark, tables.with_frames(wf_variable=source), path, 4)
        stored = with_stored_runs(spark, tables, path)
        assert _rows(stored["wf_variable"], variables.columns) == _rows(source, variables.columns)
    written = sorted((tmp_path / "runs" / "data").glob("*/*"))
    assert len(written) == len(RUN_KEYS) + 3  # a rerun on equal rows writes nothing


def test_reports_join_stored_runs_where_they_lie(spark, tables, cfg, tmp_path):
    stored = store_runs(spark, tables, str(tmp_path), 8)
    stored = tables.with_frames(**{name: stored[name] for name in RUN_KEYS})

    def combined(t):
        return combined_report(recent_observations(t, cfg), historic_review(t, cfg), tool_workstations(equipment_status(t, cfg)))

    want = combined(tables)
    assert _rows(combined(stored), want.columns) == _rows(want, want.columns) != []
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = historic_review(stored, cfg)._jdf.queryExecution().executedPlan().toString()
    # What is left are the outputs of investigations, which go to the run that they belong to.
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("SortMergeJoin") == 8


def test_review_follows_random_changes_run_by_run(spark, tables, cfg, tmp_path):
    path, seen = str(tmp_path / "review"), []

    def review(t):
        seen.append(t)
        return historic_review(t, cfg)

    def altered(name, seed):
        """The table without some rows, with some repeated, and with some nulls in its last column."""
        rows = tables[name].withColumn("_h", F.pmod(F.xxhash64(F.lit(seed), *tables[name].columns), F.lit(400)))
        last = tables[name].columns[-1]
        rows = rows.filter("_h != 0").withColumn(last, F.when(F.col("_h") != 2, F.col(last)))
        return rows.unionByName(rows.filter("_h = 1")).drop("_h")

    once = {"wf_instance", "instance_status"}  # one row for each run
    changed = tables.with_frames(**{
        n: altered(n, 1).dropDuplicates(["id_" if n == "wf_instance" else "instance_id"]) if n in once else altered(n, 1) for n in RUN_TABLES
    })
    channels = changed.with_frames(spc_channel=altered("spc_channel", 2))
    for version in (tables, changed, channels, channels):
        seen.clear()
        changes = update_by_run(spark, version, review, path).count()
        want = historic_review(version, cfg)
        assert _rows(stored_report(spark, path, want.schema), want.columns) == _rows(want, want.columns) != []
        if version is changed:
            # The first call only asks for the columns; the second has the runs that are affected.
            assert 0 < seen[1]["wf_instance"].count() < tables["wf_instance"].count() / 2
    assert changes == 0 and len(seen) == 1


def test_token_positions_follow_late_and_repeated_batches(spark, tables, tmp_path):
    log, path = tables["wf_log"], str(tmp_path / "positions")
    assert read_positions(spark, path).count() == 0
    for batch_id in (3, 0, 4, 1, 1, 2, 4):
        add_positions(spark, log.filter(F.col("id_") % 5 == batch_id), batch_id, path, most_parts=3)
    want = newest_leave_per_token(log)
    assert _rows(read_positions(spark, path), want.columns) == _rows(want, want.columns) != []
    assert len(sinks.read_parts(spark, path, want.schema)[0]) <= 3


def test_view_of_a_taken_name_is_refused(spark):
    publish_view(spark.range(1), "taken_name", replace=False)
    with pytest.raises(AnalysisException, match="taken_name"):
        publish_view(spark.range(2), "taken_name", replace=False)
    assert spark.table("taken_name").count() == 1
    assert publish_view(spark.range(2), "taken_name").count() == spark.table("taken_name").count() == 2
    spark.catalog.dropTempView("taken_name")
