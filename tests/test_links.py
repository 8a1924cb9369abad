"""References between tables and what cases have in common, against plain counting."""

import os
from collections import Counter
from math import comb
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pytest import approx

from waferline import jobs
from waferline.plans.commonality import chance_of_hits, excursion_commonality
from waferline.plans.links import orphan_reference_repair


def test_link_audit_equals_plain_counts(spark, data_root):
    source = os.path.join(data_root, "odd")

    def column(name):
        table, *path = name.split(".")
        values = pq.read_table(os.path.join(source, f"{table}.parquet"), columns=[path[0]]).column(0).to_pylist()
        if len(path) == 2:
            values = [node[path[1]] for nodes in values for node in nodes or []]
        return [v.rstrip(" ") if isinstance(v, str) else v for v in values]

    rows = jobs.source_link_audit(spark, source).collect()
    assert len(rows) == 15
    for row in rows:
        values, known = column(row.child), set(column(row.parent))
        orphans = [v for v in values if v is not None and v not in known]
        assert tuple(row)[2:] == (len(values), values.count(None), len(orphans), len(set(orphans))), row.child


def test_repair_finds_every_id_one_edit_away(spark):
    """Made-up ids over three letters, with doubled ones, against all pairs."""
    random = Random(5)
    ids = ["".join(random.choices("abé", k=random.randint(1, 5))) for _ in range(120)]
    known, used = set(ids[:50]), ids[30:] + ["x" * 5000, "", None, "ab  "]

    def one_edit(a, b):
        shorter, longer = sorted((a, b), key=len)
        if len(shorter) == len(longer):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(longer) == len(shorter) + 1 and any(longer[:i] + longer[i + 1:] == shorter for i in range(len(longer)))

    t = {
        "equipment_snapshot": spark.createDataFrame([(k + " ",) for k in known], "equip_id string"),
        "spc_sample": spark.createDataFrame([(u,) for u in used[::2]], "exval_07 string"),
        "alarm_history": spark.createDataFrame([(u,) for u in used[1::2]], "frame_equip_id string"),
        "wf_variable": spark.createDataFrame([("Tool", used[0]), ("Step", "abab")], "name_ string, stringvalue_ string"),
    }
    counts = Counter(u.rstrip(" ") for u in [*used, used[0]] if u)
    want = set()
    for orphan in set(counts) - known:
        near = [k for k in known if one_edit(orphan, k)]
        want |= {(orphan, k, len(near), counts[orphan]) for k in near or [None]}
    found = [tuple(r) for r in orphan_reference_repair(t).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_chance_of_hits_equals_the_sum_over_all_draws():
    for total, marked, drawn in ((10, 4, 5), (60, 50, 40), (300, 7, 120), (300, 290, 5)):
        ways = [comb(marked, i) * comb(total - marked, drawn - i) if drawn >= i else 0 for i in range(marked + 1)]
        for hits in range(min(marked, drawn) + 1):
            assert chance_of_hits(hits, drawn, marked, total) == approx(sum(ways[hits:]) / comb(total, drawn), rel=1e-9)


def test_planted_combination_stands_out(spark):
    """Made-up cases: one tool and recipe together cause half of the runs with root cause X; other causes are dealt at random."""
    random = Random(1)
    runs = range(400)
    planted = {i for i in runs if i % 10 == 0}
    samples = [
        (i, *(("T1", "R1") if i in planted else random.choice([("T1", "R2"), ("T2", "R1"), ("T3", "R3")])), random.choice("STU"), random.choice("12"))
        for i in runs
    ]
    cause = {i: "X" if i in planted or random.random() < 0.1 else random.choice("YZ") for i in runs}
    stamp = "timestamp_ntz"
    instances = [(i, 1, i, None, None) for i in runs] + [(1000 + i, 2, i, None, None) for i in runs]
    t = {
        "wf_definition": spark.createDataFrame([(1, "F10_A_Observation"), (2, "Investigation_Modules")], "id_ long, name_ string"),
        "wf_instance": spark.createDataFrame(instances, f"id_ long, processdefinition_ long, roottoken_ long, start_ {stamp}, end_ {stamp}")
        .withColumn("end_", F.lit("2026-01-01").cast(stamp)),
        "instance_status": spark.createDataFrame(
            [(i, None, "C") for i in runs] + [(1000 + i, i, "C") for i in runs], "instance_id long, parent_instance_id long, status string"
        ),
        "output_param": spark.createDataFrame([(1000 + i, "RC", c) for i, c in cause.items()], "instance_id long, parameter_name string, parameter_value string"),
        "spc_sample": spark.createDataFrame(samples, "instance_id long, exval_07 string, exval_10 string, exval_06 string, exval_11 string"),
    }
    found = excursion_commonality(t).orderBy("p_adjusted").collect()
    assert tuple(found[0])[:5] == ("X", "T1", "R1", None, None) and found[0].p_adjusted < 1e-20
    assert {r.root_cause for r in found if r.p_adjusted < 0.01 and not (r.tool == "T1" or r.recipe == "R1")} == set()
