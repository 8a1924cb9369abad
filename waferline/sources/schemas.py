"""Declared schemas of the source tables.

Times are site wall-clock timestamps without a zone, so they are ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import types as T

_ntz = T.TimestampNTZType()
_str = T.StringType()
_long = T.LongType()
_int = T.IntegerType()
_bin = T.BinaryType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


NODE = _struct(("id_", _long), ("name_", _str), ("class_", _str))

SCHEMAS: dict[str, T.StructType] = {
    "wf_definition": _struct(
        ("id_", _long), ("name_", _str), ("version_", _int), ("deployed_at", _ntz),
        ("nodes", T.ArrayType(NODE, True)),
    ),
    "wf_instance": _struct(
        ("id_", _long), ("version_", _int), ("processdefinition_", _long), ("roottoken_", _long),
        ("start_", _ntz), ("end_", _ntz), ("issuspended_", T.BooleanType()),
    ),
    "wf_token": _struct(
        ("id_", _long), ("processinstance_", _long), ("node_", _long), ("parent_", _long),
        ("name_", _str), ("start_", _ntz),
    ),
    "wf_log": _struct(
        ("id_", _long), ("class_", _str), ("token_", _long), ("node_", _long), ("enter_", _ntz),
        ("leave_", _ntz), ("duration_", _long), ("date_", _ntz),
    ),
    "wf_variable": _struct(
        ("id_", _long), ("processinstance_", _long), ("name_", _str), ("class_", _str),
        ("stringvalue_", _str), ("longvalue_", _long),
    ),
    "instance_status": _struct(
        ("instance_id", _long), ("parent_instance_id", _long), ("status", _str), ("updated_at", _ntz),
    ),
    "output_param": _struct(("instance_id", _long), ("parameter_name", _str), ("parameter_value", _str)),
    "spc_sample": _struct(
        ("instance_id", _long), ("seq_num", _int), ("ch_id", _long), ("parameter_name", _str),
        ("exval_00", _str), ("exval_01", _str), ("exval_04", _str), ("exval_05", _str),
        ("exval_06", _str), ("exval_07", _str), ("exval_08", _str), ("exval_10", _str),
        ("exval_11", _str), ("exval_12", _str), ("exval_14", _str), ("daval_03", _str),
        ("cf_value_09", _str), ("cf_value_10", _str), ("cf_value_11", _str), ("violations", _str),
        ("sample_value", T.DoubleType()),
    ),
    "spc_channel": _struct(("ch_id", _long), ("ch_name", _str), ("cf_value_11", _str), ("ch_state", _str)),
    "mfg_week": _struct(
        ("mfg_ww_seq_no", _long), ("mfg_year_no", _int), ("mfg_ww_no", _int), ("mfg_month_no", _int),
        ("mfg_ww_begin_datetime", _ntz), ("mfg_ww_end_datetime", _ntz),
    ),
    "equipment_snapshot": _struct(
        ("equip_oid", _bin), ("equip_id", _str), ("equip_type_id", _str), ("equip_status", _str),
        ("equip_desc", _str), ("physical_location", _str), ("mfg_facility_oid", _bin),
        ("area", _struct(("mfg_area_oid", _bin), ("mfg_area_id", _str))),
        ("workstations", T.ArrayType(_struct(("ws_oid", _bin), ("ws_name", _str)), True)),
        ("state", _struct(("equip_state_oid", _bin), ("semi_state_id", _str), ("equip_state_id", _str))),
        ("current_equip_state_datetime", _ntz), ("current_equip_state_emp_no", _long),
        ("current_equip_state_by_system", _str),
        ("worker", _struct(("worker_no", _long), ("username", _str))),
        ("production_state_change_oid", _bin),
        ("event_notes", T.ArrayType(_str, True)),
    ),
    "alarm_history": _struct(
        ("alarm_id", _long), ("ws_group_name", _str), ("frame_equip_id", _str), ("mfg_area_id", _str),
        ("flag_level_id", _str), ("default_text", _str), ("issue_details", _str),
        ("issue_datetime", _ntz), ("loaded_at", _ntz),
    ),
    "equipment_state_history": _struct(
        ("state_change_id", _long), ("equip_id", _str), ("semi_state_id", _str), ("equip_state_id", _str),
        ("state_begin_datetime", _ntz), ("state_end_datetime", _ntz), ("equip_state_emp_no", _long),
    ),
}

# Tables of the daily export; the log of state changes is kept by the equipment system itself.
TABLE_NAMES: tuple[str, ...] = tuple(name for name in SCHEMAS if name != "equipment_state_history")
