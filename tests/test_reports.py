"""The historic review and the combined report on rows whose result is known by hand."""

import os

import pytest
from pyspark.sql import functions as F

from waferline.plans import observations as R
from waferline.plans import process
from waferline.sources.schemas import SCHEMAS
from waferline.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_historic_review_has_one_row_per_observation(spark, data_root, folder):
    report = R.historic_review(Tables(spark, os.path.join(data_root, folder)))
    rows, runs = report.agg(F.count(F.lit(1)), F.countDistinct("instance_id")).first()
    assert rows == runs > 0


def test_historic_review_takes_repeated_details_together(spark, data_root):
    tables = Tables(spark, os.path.join(data_root, "sf0.001"))
    before = {r.instance_id: r for r in R.historic_review(tables).collect()}
    run, child = next((i, r.investigation_ecap_instance) for i, r in before.items() if r.investigation_ecap_instance)

    def repeated(name, key, value, **changes):
        more = tables[name].filter(F.col(key) == value)
        return tables[name].unionByName(more.withColumns({c: F.lit(v) for c, v in changes.items()}).select(tables[name].columns))

    operators = spark.createDataFrame([(-1, run, "operator", "S", "zz last", None), (-2, run, "operator", "S", "a", None)], SCHEMAS["wf_variable"])
    changed = tables.with_frames(
        wf_variable=tables["wf_variable"].unionByName(operators),
        spc_sample=repeated("spc_sample", "instance_id", run),
        wf_token=repeated("wf_token", "processinstance_", run),
        # A second investigation of the same observation, made up from the first.
        wf_instance=repeated("wf_instance", "id_", child, id_=10**12),
        instance_status=repeated("instance_status", "instance_id", child, instance_id=10**12),
        output_param=repeated("output_param", "instance_id", child, instance_id=10**12),
    )
    after = {r.instance_id: r for r in R.historic_review(changed).collect()}
    assert len(after) == R.historic_review(changed).count() == len(before)
    assert after[run].operator == "zz last"
    assert after[run].investigation_ecap_instance == 10**12
    assert after[run].rc == before[run].rc


def test_combined_report_merges_on_all_keys(spark):
    keys = {h: "k" for h, _ in R.MERGE_KEYS} | {"ch_id": "1", "ecap_template_name": "F10 DF Observation", "process_tool_name": "tool"}
    recent_keys = {r: keys[h] for h, r in R.MERGE_KEYS}

    def table(columns, rows):
        return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], ", ".join(f"{c} string" for c in columns))

    historic = table([*keys, *R.HISTORIC_ONLY], [
        {**keys, "instance_id": "both", "rc": "x"}, {**keys, "instance_id": "old", "rc": "x"},
        {**keys, "instance_id": "null key", "lot_id": None, "rc": "x"}, {**keys, "instance_id": "no station", "process_tool_name": "other"},
    ])
    recent = table([*recent_keys, *R.RECENT_ONLY], [
        {**recent_keys, "instance_id": "both", "status": "C"}, {**recent_keys, "instance_id": "new", "status": "P"},
        {**recent_keys, "instance_id": "null key", "lot_id": None, "status": "C"}, {**recent_keys, "instance_id": "closed", "status": "X"},
    ])
    tools = spark.createDataFrame([("tool", "station"), ("other", None)], "equip_id string, workstation string")
    rows = R.combined_report(recent, historic, tools).collect()
    assert sorted((r.instance_id, r.rc or "", r.status or "") for r in rows) == [
        ("both", "x", "C"), ("new", "", "P"), ("null key", "", "C"), ("null key", "x", ""), ("old", "x", ""),
    ]


def test_unknown_nodes_of_a_path_stay_apart(spark, data_root):
    tables = Tables(spark, os.path.join(data_root, "sf0.001"))
    run = tables["wf_instance"].first()
    first = tables["wf_log"].filter("class_ = 'N' and leave_ is not null").limit(1)
    log = first.select(F.explode(F.array(*map(F.lit, (-5, -5, -6)))).alias("node_"), *[c for c in first.columns if c != "node_"])
    log = log.withColumn("id_", F.monotonically_increasing_id()).withColumn("token_", F.lit(run.roottoken_)).select(first.columns)
    found = process.process_variants(tables.with_frames(wf_log=log))
    assert [r.variant for r in found.filter("variant <> ''").collect()] == ["?>?"]
