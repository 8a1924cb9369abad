"""Column functions on small hand-built rows, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from waferline.functions import classify as C
from waferline.functions import text as X
from waferline.functions import timecalc as TC


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


# Alarm detail texts below are made up for the test.
DETAILS = [
    ("IS012-2", "ETI State:RUN; Lot ID: L123456.001 Step Name: 5140-ANNEAL * Wafer ID: 0711-17"),
    ("IS012-3", "ETI State:DOWN; Lot ID: L000001.002 Step Name: X * wafer_id: 9999-01 tail"),
    ("IS012-1", "ETI State:ENG; Lot ID: L7 Step Name: ONLY STEP"),
    ("IS012-2", "no markers at all"),
    ("IS012-2", "*Step Name: before star"),
    ("is012-2", "ETI State:;Lot ID: SHORT Wafer ID: 12"),
    (None, None),
]


def test_alarm_fields_follow_markers(spark):
    df = spark.createDataFrame(DETAILS, "code string, d string")
    rows = df.select(
        X.alarm_step_name("d").alias("step"),
        X.alarm_lot_id("d").alias("lot"),
        X.alarm_wafer_id("code", "d").alias("wafer"),
        X.alarm_eti_state("d").alias("eti"),
        X.alarm_category("code").alias("cat"),
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("5140-ANNEAL", "L123456.001", "0711-17", "RUN", "WAFER ALARM"),
        ("X", "L000001.002", "9999-01", "DOWN", "UNKNOWN"),
        (None, "L7 Step Nam", None, "ENG", "LOT FAILED TO START"),
        (None, None, None, None, "WAFER ALARM"),
        (None, None, None, None, "WAFER ALARM"),
        (None, "SHORT Wafer", None, "", None),
        (None, None, None, None, None),
    ]


def test_alarm_code_is_first_seven_characters(spark):
    assert _one(spark, [("IS012-2 text",), ("IS01",), (None,)], "t string", X.alarm_code("t")) == [
        "IS012-2", "IS01", None,
    ]


def test_strip_site_prefix_keeps_trailing_blanks_and_case(spark):
    got = _one(
        spark, [("F10  DIFFUSION",), ("DIFFUSION",), ("F10 thin films ",), (" lead",), (None,)], "t string",
        X.strip_site_prefix("t"),
    )
    assert got == ["DIFFUSION", "DIFFUSION", "thin films ", "lead", None]


def test_clean_markup_is_exact(spark):
    got = _one(spark, [("a&nbsp;b<br>c<BR>d",), ("<br><br>",), (None,)], "t string", X.clean_markup("t"))
    assert got == ["a b; c<BR>d", "; ; ", None]


def test_work_week_label_pads_week(spark):
    got = _one(spark, [(2026, 3), (2026, 52)], "y int, w int", X.work_week_label("y", "w"))
    assert got == ["202603", "202652"]


def test_flag_is_true_only_for_exact_true(spark):
    got = _one(spark, [("true",), ("TRUE",), (" true",), ("",), (None,)], "v string", C.flag("v").cast("string"))
    assert got == ["1.00", "0.00", "0.00", "0.00", "0.00"]


def test_instance_subtype_first_match(spark):
    rows = [
        ("H", "F10_DF_LOTDISPO_Observation"),
        ("H", "LOTDISPO_F10_Observation"),
        (None, "F10DFXFDXObservation"),
        (None, "F10_QT_Observation"),
        ("H", "F10_DF_Observation"),
        ("h", "F10_DF_Observation"),
    ]
    got = _one(spark, rows, "level string, t string", C.instance_subtype("level", "t"))
    assert got == ["DISPO", "SPACE_Chronic", "FD", "QTIME", "SPACE_Chronic", "SPACE"]


def test_instance_type(spark):
    rows = [("", "F10_LOTDISPO_Observation"), (None, "F10_LOTDISPO_Observation"), (None, "LOTDISPO_x")]
    got = _one(spark, rows, "level string, t string", C.instance_type("level", "t"))
    assert got == ["RDA", "DISPO", "SPACE"]


def test_recode_state(spark):
    got = _one(
        spark, [("UNSCHEDULED_DOWNTIME  ",), ("SCHEDULED_DOWNTIME",), ("PRODUCTIVE ",), (None,)], "s string",
        C.recode_state("s"),
    )
    assert got == ["UNSCHED_DOWN", "SCHED_DOWN", "PRODUCTIVE", None]


def test_resolve_actor(spark):
    rows = [
        ((7, "jdoe  "), 7),
        ((7, " jdoe"), 7),
        ((8, "other"), 7),
        ((7, ""), 7),
        ((0, None), 0),
        (None, 0),
        (None, None),
        ((5, None), 5),
    ]
    df = spark.createDataFrame(rows, "worker struct<worker_no bigint, username string>, e bigint")
    got = [r[0] for r in df.select(C.resolve_actor("worker", "e")).collect()]
    assert got == ["jdoe", " jdoe", "7", "7", "* AUTO TOOL *", "* AUTO TOOL *", None, "5"]


def test_minutes_to_close_counts_fractions(spark):
    rows = [
        (dt.datetime(2026, 1, 1, 23, 59, 30), dt.datetime(2026, 1, 2, 0, 1, 0)),
        (dt.datetime(2026, 1, 2), dt.datetime(2026, 1, 1, 23, 0)),
        (dt.datetime(2026, 1, 2), None),
    ]
    df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz")
    got = [r[0] for r in df.select(TC.minutes_to_close("s", "e")).collect()]
    assert got == [1.5, -60.0, -1.0]


def test_minute_boundaries(spark):
    as_of = dt.datetime(2027, 1, 1)
    rows = [(dt.datetime(2026, 12, 31, 23, 59, 59),), (dt.datetime(2026, 12, 31, 23, 0, 0, 1),)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    got = [r[0] for r in df.select(TC.minute_boundaries("t", TC.ts_lit(as_of))).collect()]
    assert got == [1, 60]


def test_legacy_hours_in_state(spark):
    as_of = dt.datetime(2027, 1, 1)
    rows = [
        (as_of - dt.timedelta(days=12),),
        (as_of - dt.timedelta(days=6, hours=23),),
        (as_of - dt.timedelta(days=6),),
        (None,),
    ]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    got = [r[0] for r in df.select(TC.legacy_hours_in_state("t", as_of)).collect()]
    assert got == [0.5, 0.3, 0.3, None]


def test_serial_day_and_time_of_day(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 4, 5, 6, 7, 890000),)], "t timestamp_ntz")
    r = df.select(TC.serial_day("t"), TC.time_of_day("t")).first()
    assert tuple(r) == ((dt.date(2026, 1, 4) - dt.date(1899, 12, 30)).days, "05:06:07")


def test_timestamp_literal_is_wall_clock(spark):
    value = dt.datetime(2026, 3, 29, 2, 30)
    got = spark.range(1).select(TC.ts_lit(value).alias("t"), F.typeof(TC.ts_lit(value))).first()
    assert got[0] == value and got[1] == "timestamp_ntz"
