"""Reports and models on small made-up exports whose results are known by hand."""

import datetime as dt
import math
import random

import pytest

from waferline.config import MAIN_FACILITY_OID, ReportConfig
from waferline.plans import equipment, models, observations, past_cases, tool_states
from waferline.sources.schemas import SCHEMAS
from waferline.sources.tables import Tables

CFG = ReportConfig(as_of=dt.datetime(2027, 1, 1))


def at(day: str, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime.fromisoformat(f"{day}T{hour:02}:{minute:02}")


WEEKS = [
    {"mfg_ww_seq_no": n, "mfg_year_no": 2026, "mfg_ww_no": n, "mfg_ww_begin_datetime": at(begin), "mfg_ww_end_datetime": at(end)}
    for n, begin, end in ((9, "2026-12-06", "2026-12-13"), (10, "2026-12-13", "2026-12-20"))
]
TEMPLATES = [{"id_": 1, "name_": "F10_CMP_Observation", "nodes": []}, {"id_": 2, "name_": "CMP_Investigation_Modules", "nodes": []}]


@pytest.fixture()
def export(spark):
    """Makes all source tables from the rows given; columns left out are null."""

    def make(**rows):
        rows = {"mfg_week": WEEKS, "wf_definition": TEMPLATES} | rows
        return Tables(spark, None, {
            name: spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows.get(name, [])], schema)
            for name, schema in SCHEMAS.items()
        })

    return make


def run(number: int, start: dt.datetime, end: dt.datetime | None = None, template: int = 1) -> dict:
    return {"id_": number, "processdefinition_": template, "roottoken_": number + 1000, "start_": start, "end_": end}


def test_recent_observations(export):
    early = at("2026-09-01")
    tables = export(
        wf_instance=[
            run(1, early, at("2026-12-12", 23)), run(2, early), run(3, early, at("2026-11-05", 23)), run(4, early),
            run(5, early, at("2026-12-12"), template=2),
        ],
        wf_log=[
            {"id_": n, "class_": "N", "token_": token, "node_": 7, "leave_": leave}
            for n, (token, leave) in enumerate([(1002, at("2026-12-08")), (1002, at("2026-12-13")), (1004, at("2026-10-01"))])
        ],
        wf_token=[{"id_": 1001, "processinstance_": 1}, {"id_": 1, "processinstance_": 1}, {"id_": 1002, "processinstance_": 2}],
        wf_variable=[
            {"id_": 1, "processinstance_": 1, "name_": "Level", "stringvalue_": "Tool"},
            {"id_": 2, "processinstance_": 1, "name_": "eCAP_Area", "stringvalue_": "F10 cmp"},
            {"id_": 3, "processinstance_": 2, "name_": "eCAP_Area", "stringvalue_": "F10 wet"},
        ],
        instance_status=[{"instance_id": n, "status": "P"} for n in range(1, 6)],
        spc_channel=[{"ch_id": 5, "ch_name": "thickness"}],
        spc_sample=[
            *[{"instance_id": n, "seq_num": 1, "ch_id": 5, "cf_value_11": "cmp"} for n in range(1, 6)],
            {"instance_id": 1, "seq_num": 2, "ch_id": 5, "exval_00": "ECAP"}, {"instance_id": 2, "seq_num": 2, "ch_id": 6},
        ],
    )
    rows = observations.recent_observations(tables, CFG).collect()
    # Run 1 has two tokens. Run 2 is open, and its newest move counts. The others are too old or no observations.
    assert sorted((r.instance_id, r.ww, r.area, r.ecap_area, r.impacted_level, r.seq_num) for r in rows if r.instance_id == 1) == [
        (1, "202609", "CMP", "F10 CMP", "Tool", 1)
    ] * 2
    assert [(r.instance_id, r.ww, r.ecap_area, r.last_node_update) for r in rows if r.instance_id != 1] == [
        (2, "202610", None, at("2026-12-13"))
    ]


def stay(tool: str, state: str, begin: dt.datetime, end: dt.datetime | None) -> dict:
    return {"equip_id": tool, "semi_state_id": state, "state_begin_datetime": begin, "state_end_datetime": end}


def test_tool_reliability(export):
    day = "2026-12-08"
    down = [(0, 2), (1, 3), (3, 4), (10, 11)]  # the first three are one failure
    up = [(4, 10), (5, 8)]
    tables = export(equipment_state_history=[
        *[stay("A ", "UNSCHEDULED_DOWNTIME", at(day, a), at(day, b)) for a, b in down],
        *[stay("A", "PRODUCTIVE ", at(day, a), at(day, b)) for a, b in up],
        stay("A", "PRODUCTIVE", at(day, 9), at(day, 9)),
        stay("B", "PRODUCTIVE", at("2026-12-31", 12), None),
    ])
    found = {r.equip_id: tuple(r)[1:] for r in tool_states.tool_reliability(tables, CFG).collect()}
    assert found == {"A": (2, 5.0, 6.0, 3.0, 2.5), "B": (0, 0.0, 12.0, None, None)}


def test_tool_downtime_weeks(export):
    tables = export(
        equipment_state_history=[stay("A", "SCHEDULED_DOWNTIME", at("2026-12-12", 12), at("2026-12-13", 6))],
        wf_instance=[run(1, at("2026-12-12", 13)), run(2, at("2026-12-13", 6)), run(3, at("2026-12-12", 13))],
        spc_sample=[{"instance_id": n, "seq_num": s, "exval_07": tool} for n, s, tool in ((1, 1, "A"), (1, 2, "A"), (2, 1, "A"), (3, 1, "B"))],
    )
    found = sorted(map(tuple, tool_states.tool_downtime_weeks(tables, CFG).collect()))
    assert found == [("A", 9, "SCHED_DOWN", 12.0, 1), ("A", 10, "SCHED_DOWN", 6.0, 0)]


def test_equipment_status(export):
    tool = {
        "equip_id": "A ", "equip_type_id": "POLISHER ", "equip_status": "ACTIVE ", "mfg_facility_oid": bytes.fromhex(MAIN_FACILITY_OID),
        "area": (None, "F10 DIFFUSION "), "workstations": [(None, "W1 "), (None, "W2")], "state": (None, "UNSCHEDULED_DOWNTIME ", "PM "),
        "current_equip_state_datetime": at("2026-12-31", 20, 30), "current_equip_state_emp_no": 0,
    }
    others = [
        {"equip_type_id": "PUMP"}, {"equip_type_id": "FOUP X"}, {"equip_type_id": None}, {"equip_status": "RETIRED"}, {"workstations": []},
        {"state": None}, {"area": (None, "F10 CMP")}, {"mfg_facility_oid": b"other"},
    ]
    tables = export(equipment_snapshot=[tool, {**tool, "equip_id": "B", "workstations": [(None, "W3")], "event_notes": ["x", "y"]},
                                        *[{**tool, "equip_id": "left out", **changes} for changes in others]])
    rows = equipment.equipment_status(tables, CFG).collect()
    assert sorted((r.equip_id, r.ws_name, r.event_note_text or "") for r in rows) == [("A", "W1", ""), ("A", "W2", ""), ("B", "W3", "x"), ("B", "W3", "y")]
    assert {(r.semi_state_id, r.equip_state_id, r.hours_in_state, r.state_serial_day, r.state_time_of_day, r.changed_by) for r in rows} == {
        ("UNSCHED_DOWN", "PM", 11.5, 46387, "20:30:00", "* AUTO TOOL *")
    }


def test_root_cause_recurrence(export):
    closed = {1: ("valve", "A"), 2: ("valve", "B"), 3: ("pump", "C")}
    tables = export(
        wf_instance=[
            *[run(n, at("2026-06-01"), at("2026-06-02")) for n in closed], *[run(n + 100, at("2026-06-01"), template=2) for n in closed],
            # After 8 days on tool A, and after 57 on tool C; on tool B another channel is concerned.
            run(11, at("2026-06-10")), run(12, at("2026-06-10")), run(13, at("2026-07-29")),
        ],
        instance_status=[
            *[{"instance_id": n, "status": "C"} for n in closed], *[{"instance_id": n + 100, "parent_instance_id": n, "status": "C"} for n in closed],
        ],
        output_param=[{"instance_id": n + 100, "parameter_name": "RC", "parameter_value": cause} for n, (cause, _) in closed.items()],
        spc_sample=[{"instance_id": n, "ch_id": ch, "exval_07": tool} for n, ch, tool in (
            (1, 5, "A"), (2, 5, "B"), (3, 5, "C"), (11, 5, "A"), (12, 6, "B"), (13, 5, "C"),
        )],
    )
    assert sorted(map(tuple, past_cases.root_cause_recurrence(tables).collect())) == [("pump", 1, 0, 0.0), ("valve", 2, 1, 0.5)]


def runs_with_labels(spark, label, count: int = 1500):
    """Made-up runs on ten tools; the label depends on the tool and on chance."""
    pick = random.Random(4)
    rows = [("template", pick.choice(("CMP", "WET")), tool, "NA", float(label(tool, pick))) for tool in range(10) for _ in range(count // 10)]
    pick.shuffle(rows)
    columns = ", ".join(f"{c} string" for c in models.FEATURES)
    half = len(rows) // 2
    return [spark.createDataFrame([(*r[:2], str(r[2]), *r[3:]) for r in part], f"{columns}, label double") for part in (rows[:half], rows[half:])]


def test_root_cause_model_learns_from_tools(spark):
    train, test = runs_with_labels(spark, lambda tool, pick: pick.random() < (0.9 if tool < 3 else 0.1))
    share = train.agg({"label": "avg"}).first()[0]
    rows = models.fit_root_cause_model(train).transform(test).select("label", "probability").collect()
    loss = sum(-math.log(r.probability[int(r.label)]) for r in rows) / len(rows)
    constant = sum(-math.log(share if r.label else 1 - share) for r in rows) / len(rows)
    assert loss < 0.85 * constant


def test_close_time_model_learns_from_tools(spark):
    train, test = runs_with_labels(spark, lambda tool, pick: 3 + tool / 3 + pick.gauss(0, 0.5))
    mean = train.agg({"label": "avg"}).first()[0]
    rows = models.fit_close_time_model(train).transform(test).select("label", "prediction").collect()
    error, constant = (math.sqrt(sum((r.label - guess(r)) ** 2 for r in rows) / len(rows)) for guess in (lambda r: r.prediction, lambda r: mean))
    assert error < 0.6 * constant
