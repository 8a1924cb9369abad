"""Jobs whose result is not stated in SQL: checked against a brute-force computation, by round
trips through the tables they write, or by held-out accuracy."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import bag
from waferline import jobs
from waferline.plans import models
from waferline.sources.tables import Tables

FOLDERS = ["sf0.01", "odd"]

OBSERVATION_RUNS = """
    SELECT i.id_ AS instance_id, d.name_ AS template_name, i.start_, i.end_
    FROM read_parquet('{src}/wf_instance.parquet') i
    JOIN read_parquet('{src}/wf_definition.parquet') d ON i.processdefinition_ = d.id_
    WHERE d.name_ LIKE 'F10%_Observation%'
"""


@pytest.fixture()
def fresh_output(spark, tmp_path):
    """Point the writing jobs at a new folder for the test."""
    spark.conf.set("spark.waferline.outputDir", str(tmp_path / "out"))
    yield str(tmp_path / "out")
    spark.conf.unset("spark.waferline.outputDir")


def _components_by_union_find(pairs, lots):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for lot in lots:
        find(("lot", lot))
    for lot, tool in pairs:
        a, b = find(("lot", lot)), find(("tool", tool))
        if a != b:
            parent[a] = b
    members = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    out = {}
    for group in members.values():
        group_lots = [v for kind, v in group if kind == "lot"]
        tools = [v for kind, v in group if kind == "tool"]
        least = min(group_lots, key=lambda s: s.encode())
        for lot in group_lots:
            out[lot] = (least, len(group_lots), len(tools))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_lot_tool_components_match_union_find(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    con = duckdb.connect()
    rows = con.execute(
        f"""
        WITH runs AS ({OBSERVATION_RUNS.format(src=src)})
        SELECT s.exval_12, s.exval_07 FROM read_parquet('{src}/spc_sample.parquet') s
        WHERE s.exval_12 IS NOT NULL AND s.instance_id IN (SELECT instance_id FROM runs)
        """
    ).fetchall()
    lots = {lot for lot, _ in rows}
    pairs = {(lot, tool) for lot, tool in rows if tool is not None}
    want = _components_by_union_find(pairs, lots)
    got = {r["lot_id"]: (r["component"], r["component_lots"], r["component_tools"])
           for r in jobs.lot_tool_components(spark, src).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_close_time_quantiles_within_rank_bound(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    rows = con.execute(
        f"""
        WITH runs AS ({OBSERVATION_RUNS.format(src=src)})
        SELECT r.template_name, date_diff('microsecond', r.start_, r.end_) / 6e7 AS m
        FROM runs r JOIN read_parquet('{src}/instance_status.parquet') s ON s.instance_id = r.instance_id
        WHERE s.status = 'C' AND r.end_ IS NOT NULL
        """
    ).fetchall()
    values = {}
    for name, m in rows:
        values.setdefault(name, []).append(m)
    got = {r["template_name"]: r for r in jobs.close_time_quantiles(spark, src).collect()}
    assert set(got) == set(values)
    for name, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[name]
        assert row["closed"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if abs(v - row[col]) < 1e-6]
            assert ranks, f"{name} {col} {row[col]} is not one of the values"
            assert any(abs(r - target) <= slack for r in ranks), f"{name} {col} rank off"


def _report_bag(df, drop=()):
    cols = sorted(c for c in df.columns if c not in drop)
    return bag([tuple(r) for r in df.select(*cols).collect()])


def test_historic_review_merge_round_trip(spark, data_root, fresh_output):
    src = os.path.join(data_root, "sf0.01")
    report = jobs.historic_review(spark, src)
    first = _report_bag(jobs.historic_review_merge(spark, src))
    assert _report_bag(jobs.historic_review_merge(spark, src), ("source_updated_at",)) == _report_bag(report)
    assert _report_bag(jobs.historic_review_merge(spark, src)) == first


def test_recent_snapshot_rerun_replaces_its_date(spark, data_root, fresh_output):
    src = os.path.join(data_root, "sf0.01")
    once = jobs.recent_observations_snapshot(spark, src).count()
    twice = jobs.recent_observations_snapshot(spark, src).count()
    assert once == twice == jobs.recent_observations(spark, src).count()


def test_alarm_feed_merge_is_idempotent(spark, data_root, fresh_output):
    src = os.path.join(data_root, "odd")
    n = jobs.load_alarm_feed(spark, src).count()
    again = jobs.load_alarm_feed(spark, src)
    assert again.count() == n == again.select("alarm_id").distinct().count()


def test_refresh_publishes_the_reports(spark, data_root, fresh_output):
    src = os.path.join(data_root, "sf0.01")
    other = {r["table_name"] for r in jobs.combined_report_refresh(spark, os.path.join(data_root, "sf0.001")).collect()}
    published = {r["table_name"].split(".")[-1]: r for r in jobs.combined_report_refresh(spark, src).collect()}
    assert other.isdisjoint(r["table_name"] for r in published.values())
    for name in ("recent_observations", "historic_review", "combined_report"):
        direct = getattr(jobs, name if name != "combined_report" else "combined_from_sources")(spark, src)
        stored = spark.table(published[name]["table_name"])
        assert _report_bag(stored) == _report_bag(direct), name


def test_published_views_count_like_the_reports(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    counts = {r["view_name"]: r["rows"] for r in jobs.report_views_publish(spark, src).collect()}
    assert counts["recent_observations"] == jobs.recent_observations(spark, src).count()
    assert counts["historic_review"] == jobs.historic_review(spark, src).count()
    assert counts["combined_report"] == jobs.combined_from_sources(spark, src).count()


def _split(df, seed=7):
    return df.randomSplit([0.8, 0.2], seed)


def test_root_cause_model_scores_held_out_runs(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    train, test = _split(models.root_cause_training(t))
    model = models.fit_root_cause_model(train)
    scored = model.transform(test).select("label", F.col("probability")).collect()
    assert scored
    base = sum(r["label"] for r in train.select("label").collect()) / train.count()
    log_loss = -sum(math.log(max(1e-9, r["probability"][1] if r["label"] == 1 else 1 - r["probability"][1]))
                    for r in scored) / len(scored)
    prior_loss = -sum(math.log(max(1e-9, base if r["label"] == 1 else 1 - base)) for r in scored) / len(scored)
    # Regularised one-hot logistic regression should not do much worse than the training prior.
    assert log_loss <= prior_loss * 1.25


def test_close_time_model_predicts_held_out_runs(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    train, test = _split(models.close_time_training(t))
    model = models.fit_close_time_model(train)
    rows = model.transform(test).select("label", "prediction").collect()
    assert rows
    mean = train.agg(F.avg("label")).first()[0]
    rmse = math.sqrt(sum((r["label"] - r["prediction"]) ** 2 for r in rows) / len(rows))
    base = math.sqrt(sum((r["label"] - mean) ** 2 for r in rows) / len(rows))
    assert rmse <= base * 1.25


def test_model_outputs_cover_open_runs(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    likelihood = jobs.root_cause_likelihood(spark, src)
    forecast = jobs.close_time_forecast(spark, src)
    open_runs = models.open_runs(Tables(spark, src)).count()
    assert likelihood.count() == forecast.count() == open_runs
    bad = likelihood.filter((F.col("root_cause_probability") < 0) | (F.col("root_cause_probability") > 1)).count()
    assert bad == 0
    assert forecast.filter(F.col("predicted_minutes_to_close") < 0).count() == 0
    assert Counter(r["instance_id"] for r in likelihood.select("instance_id").collect()).most_common(1)[0][1] == 1
