"""Equipment reports over the nested current-state snapshot.

The snapshot carries each tool's area, state, worker, workstation assignments and event notes as
nested fields, so the equipment report needs no joins: filters on top-level and struct fields,
then ``explode`` for the assignment and note rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waferline.config import (
    ACTIVE_STATUS,
    DIFFUSION_AREA,
    EXCLUDED_EQUIPMENT_PREFIXES,
    EXCLUDED_EQUIPMENT_TYPES,
    STATE_CLOCK_OFFSET_HOURS,
    ReportConfig,
)
from waferline.functions import classify as C
from waferline.functions import timecalc as TC

Tbl = Mapping[str, DataFrame]


def _production_tools(t: Tbl, cfg: ReportConfig) -> DataFrame:
    """Active production tools of the facility's diffusion area with a known state and a workstation
    assignment; support-equipment types are left out. Comparisons are case-sensitive."""
    e = t["equipment_snapshot"]
    etype = F.rtrim("equip_type_id")
    keep = (
        (F.col("mfg_facility_oid") == F.unhex(F.lit(cfg.facility_oid)))
        & (F.rtrim("equip_status") == ACTIVE_STATUS)
        & F.col("area").isNotNull()
        & F.col("area.mfg_area_id").like(DIFFUSION_AREA)
        & F.col("state").isNotNull()
        & (F.size("workstations") > 0)
        & etype.isNotNull()
        & ~etype.isin(list(EXCLUDED_EQUIPMENT_TYPES))
    )
    for prefix in EXCLUDED_EQUIPMENT_PREFIXES:
        keep = keep & ~etype.like(prefix)
    return e.filter(keep)


def equipment_status(t: Tbl, cfg: ReportConfig) -> DataFrame:
    """Current state of active diffusion production equipment: one row per tool, workstation
    assignment and event note (one row with a NULL note when it has none)."""
    e = _production_tools(t, cfg)
    e = e.withColumn("_ws", F.explode("workstations")).withColumn("_note", F.explode_outer("event_notes"))
    since = F.col("current_equip_state_datetime")
    return e.select(
        F.rtrim("area.mfg_area_id").alias("mfg_area_id"),
        F.rtrim("equip_type_id").alias("equip_type_id"),
        F.rtrim("equip_id").alias("equip_id"),
        F.rtrim("_ws.ws_name").alias("ws_name"),
        C.recode_state("state.semi_state_id").alias("semi_state_id"),
        F.rtrim("state.equip_state_id").alias("equip_state_id"),
        TC.hours_in_state(since, cfg.as_of, STATE_CLOCK_OFFSET_HOURS).alias("hours_in_state"),
        TC.serial_day(since).alias("state_serial_day"),
        TC.time_of_day(since).alias("state_time_of_day"),
        F.rtrim("equip_desc").alias("equip_desc"),
        F.rtrim("physical_location").alias("physical_location"),
        C.resolve_actor("worker", "current_equip_state_emp_no").alias("changed_by"),
        F.rtrim("current_equip_state_by_system").alias("current_equip_state_by_system"),
        F.col("_note").alias("event_note_text"),
    )


def tool_workstations(status: DataFrame) -> DataFrame:
    """Workstation of each frame tool (characters 9-10 of its id are '00'), not de-duplicated."""
    frames = status.filter(F.substring("equip_id", 9, 2) == "00")
    return frames.select("equip_id", F.col("ws_name").alias("workstation"))


def equipment_snapshot_flatten(t: Tbl) -> DataFrame:
    """Flat tool-assignment rows: one per tool and workstation entry (NULL entry if none)."""
    e = t["equipment_snapshot"].withColumn("_ws", F.explode_outer("workstations"))
    return e.select(
        "equip_oid",
        "equip_id",
        "equip_type_id",
        "equip_status",
        "mfg_facility_oid",
        "current_equip_state_datetime",
        "current_equip_state_emp_no",
        F.col("area.mfg_area_id").alias("mfg_area_id"),
        F.col("state.semi_state_id").alias("semi_state_id"),
        F.col("state.equip_state_id").alias("equip_state_id"),
        F.col("worker.username").alias("username"),
        F.col("_ws.ws_oid").alias("ws_oid"),
        F.col("_ws.ws_name").alias("ws_name"),
        F.coalesce(F.size("event_notes"), F.lit(0)).cast("int").alias("note_count"),
    )


def equipment_notes(t: Tbl) -> DataFrame:
    """One row per tool and event note, with the note's position."""
    e = t["equipment_snapshot"]
    return e.select("equip_oid", F.posexplode("event_notes").alias("note_no", "event_note_text"))


def equipment_tools(t: Tbl) -> DataFrame:
    """One row per tool with its nested lookups flattened and no arrays."""
    e = t["equipment_snapshot"]
    return e.select(
        "equip_oid", "equip_id", "equip_type_id", "equip_status", "equip_desc", "physical_location",
        "mfg_facility_oid", F.col("area.mfg_area_oid").alias("mfg_area_oid"),
        F.col("area.mfg_area_id").alias("mfg_area_id"), F.col("state.equip_state_oid").alias("equip_state_oid"),
        F.col("state.semi_state_id").alias("semi_state_id"), F.col("state.equip_state_id").alias("equip_state_id"),
        "current_equip_state_datetime", "current_equip_state_emp_no", "current_equip_state_by_system",
        F.col("worker.worker_no").alias("worker_no"), F.col("worker.username").alias("username"),
        "production_state_change_oid",
    )


def equipment_state_counts(t: Tbl) -> DataFrame:
    """Tools per area and recoded state over the whole snapshot; NULLs form their own groups."""
    e = t["equipment_snapshot"]
    g = e.groupBy(
        F.rtrim("area.mfg_area_id").alias("mfg_area_id"), C.recode_state("state.semi_state_id").alias("semi_state_id")
    )
    return g.agg(
        F.count(F.lit(1)).alias("tools"),
        F.count(F.when(F.rtrim("equip_status") == ACTIVE_STATUS, F.lit(1))).alias("active_tools"),
    )


def resolve_actor(t: Tbl) -> DataFrame:
    e = t["equipment_snapshot"]
    return e.select("equip_oid", C.resolve_actor("worker", "current_equip_state_emp_no").alias("changed_by"))


def hours_in_state_legacy(t: Tbl, cfg: ReportConfig) -> DataFrame:
    """Whole days in the current state divided by 24, rounded to one decimal (a unit error kept as
    the legacy figure)."""
    e = t["equipment_snapshot"]
    return e.select("equip_oid", TC.legacy_hours_in_state("current_equip_state_datetime", cfg.as_of).alias("legacy_hours"))


def write_equipment_tables(spark: SparkSession, t: Tbl, folder: str) -> DataFrame:
    """Write the flat tables ``tools``, ``assignments`` and ``notes`` into ``folder``, which must be new,
    and return the assignments as written."""
    tables = {"tools": equipment_tools(t), "notes": equipment_notes(t), "assignments": equipment_snapshot_flatten(t)}
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}")
    return spark.read.schema(tables["assignments"].schema).parquet(f"{folder}/assignments")
