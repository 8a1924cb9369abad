"""Drift scores and survival estimates on hand-made rows, against sequential loops and worked examples."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import session_settings
from waferline.config import ReportConfig
from waferline.plans.drift import weighted_means
from waferline.plans.survival import close_time_survival


@pytest.mark.parametrize("weight", [0.01, 0.2, 0.9])
def test_weighted_means_equal_a_loop(spark, weight):
    counts = {1: 20_000, 2: 1, 3: 400}  # one channel has nearly all points
    rows = [(ch, i, float((i * i * 7919 + ch) % 1009), 500.0) for ch, n in counts.items() for i in range(1, n + 1)]
    points = spark.createDataFrame(rows, "ch_id long, point_no long, value double, mean double")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        found = weighted_means(points, "ch_id", weight).withColumn("task", F.spark_partition_id()).collect()
    got, want = {(r.ch_id, r.point_no): r.ewma for r in found}, {}
    for ch, i, value, mean in rows:
        want[ch, i] = weight * value + (1 - weight) * want.get((ch, i - 1), mean)
    assert got == pytest.approx(want, rel=1e-12)
    assert len({r.task for r in found if r.ch_id == 1}) > 1


def test_survival_of_a_worked_example(spark):
    start, day = dt.datetime(2026, 1, 1), dt.timedelta(days=1)
    # Days from start to end and status; the clock stops after 60 days.
    runs = [(10, "C"), (10, "C"), (10, "X"), (20, "C"), (None, None), (40, "C"), (90, "C"), (-1, "C"), (None, "C")]
    instances = [(i, 1, i, start, None if d is None else start + d * day) for i, (d, _) in enumerate(runs)]
    instances += [(100 + i, 2, i, start, None) for i in range(3)]
    t = {
        "wf_definition": spark.createDataFrame([(1, "F10_A_Observation"), (2, "F10_B_Observation")], "id_ long, name_ string"),
        "wf_instance": spark.createDataFrame(instances, "id_ long, processdefinition_ long, roottoken_ long, start_ timestamp_ntz, end_ timestamp_ntz"),
        "instance_status": spark.createDataFrame([(i, s) for i, (_, s) in enumerate(runs)], "instance_id long, status string"),
    }
    found = {r.template_name: r for r in close_time_survival(t, ReportConfig(as_of=start + 60 * day)).collect()}
    # Seven runs count: 2 of 7 complete on day 10, 1 of 4 on day 20, 1 of 3 on day 40.
    a = found["F10_A_Observation"]
    assert (a.runs, a.completed, a.p50_minutes) == (7, 4, 40 * 1440)
    assert a.completed_30d == pytest.approx(1 - 5 / 7 * 3 / 4)
    assert tuple(found["F10_B_Observation"])[1:] == (3, 0, None, 0.0)
