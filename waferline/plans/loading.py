"""Loading the raw export into curated tables and merging the alarm feed.

The curated load reads every table with its declared schema (a missing or retyped column fails the
load), writes rows that carry all required identifiers unchanged, repeated rows included, and sets
aside the others with the rule they broke. Both outputs are replaced on a rerun.

The alarm feed is merged into a table holding each alarm once. The table is partitioned by issue
date; a batch only rewrites the dates it touches, so a daily load costs the size of the day, while
late arrivals reopen only their own day.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waferline.session import checkpoint_root
from waferline.sources.schemas import SCHEMAS, TABLE_NAMES
from waferline.sources.sinks import read_partitions, replace_partitions
from waferline.sources.tables import read_table

# Columns that must be filled for a row to be loaded, per source table.
REQUIRED_COLUMNS: Mapping[str, tuple[str, ...]] = {
    "wf_definition": ("id_",),
    "wf_instance": ("id_", "processdefinition_", "roottoken_"),
    "wf_token": ("id_", "processinstance_"),
    "wf_log": ("id_", "token_"),
    "wf_variable": ("id_", "processinstance_", "name_"),
    "instance_status": ("instance_id",),
    "output_param": ("instance_id", "parameter_name"),
    "spc_sample": ("instance_id", "seq_num", "ch_id"),
    "spc_channel": ("ch_id",),
    "mfg_week": ("mfg_ww_seq_no", "mfg_ww_begin_datetime", "mfg_ww_end_datetime"),
    "equipment_snapshot": ("equip_oid",),
    "alarm_history": ("alarm_id", "issue_datetime"),
}

ALARM_COLUMNS = tuple(f.name for f in SCHEMAS["alarm_history"].fields)


def _any_missing(required: tuple[str, ...]):
    cond = F.lit(False)
    for c in required:
        cond = cond | F.col(c).isNull()
    return cond


def _failed_rule(required: tuple[str, ...]):
    return F.concat_ws(", ", *[F.when(F.col(c).isNull(), F.lit(f"{c} is null")) for c in required])


def load_workflow_tables(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Write curated tables to ``target_dir/curated/<table>`` and quarantined rows to
    ``target_dir/quarantine`` (partitioned by table name, each row kept as JSON with the rule it
    broke); return the load summary, counted from what was written.

    Each table is scanned twice, once per output; the quarantine scan filters on IS NULL, which
    Parquet row-group statistics answer, so clean row groups are skipped without being read.
    """
    curated_root = os.path.join(target_dir, "curated")
    quarantine_path = os.path.join(target_dir, "quarantine")
    quarantined = []
    for name in TABLE_NAMES:
        required = REQUIRED_COLUMNS[name]
        df = read_table(spark, source_dir, name, check=True)
        bad = _any_missing(required)
        df.filter(~bad).write.mode("overwrite").parquet(os.path.join(curated_root, name))
        quarantined.append(
            df.filter(bad).select(
                F.lit(name).alias("table_name"),
                _failed_rule(required).alias("failed_rule"),
                F.to_json(F.struct(*df.columns)).alias("record"),
            )
        )
    rejects = quarantined[0]
    for q in quarantined[1:]:
        rejects = rejects.unionByName(q)
    rejects.write.mode("overwrite").partitionBy("table_name").parquet(quarantine_path)
    return load_summary(spark, target_dir)


def load_summary(spark: SparkSession, target_dir: str) -> DataFrame:
    """Rows read, quarantined and written per table, from the written curated and quarantine data."""
    written = None
    for name in TABLE_NAMES:
        part = spark.read.parquet(os.path.join(target_dir, "curated", name)).agg(
            F.count(F.lit(1)).alias("rows_written")
        ).select(F.lit(name).alias("table_name"), "rows_written")
        written = part if written is None else written.unionByName(part)
    rejects = read_partitions(spark, os.path.join(target_dir, "quarantine"))
    if rejects is None:
        rejected = spark.createDataFrame([], "table_name string, rows_quarantined bigint")
    else:
        rejected = rejects.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_quarantined"))
    out = written.join(rejected, "table_name", "left").withColumn(
        "rows_quarantined", F.coalesce(F.col("rows_quarantined"), F.lit(0).cast("bigint"))
    )
    return out.select(
        "table_name",
        (F.col("rows_written") + F.col("rows_quarantined")).alias("rows_read"),
        "rows_quarantined",
        "rows_written",
    )


def merge_alarm_batch(spark: SparkSession, batch: DataFrame, table_path: str) -> DataFrame:
    """Upsert a batch of the alarm feed into the table at ``table_path``, keyed by alarm id.

    Copies of an alarm id are identical re-deliveries, so keeping any one copy is exact and the
    merge is idempotent: loading a batch twice, in any order with other batches, or again after a
    stopped run, gives the same table. Only the issue dates in the batch are read back (a
    broadcast of the batch's few dates lets dynamic partition pruning skip the others) and
    written anew beside the old ones, which count until the new ones are complete. Returns the table's
    alarm columns.
    """
    checkpoint_root(spark)
    incoming = batch.select(*ALARM_COLUMNS).withColumn("issue_date", F.to_date("issue_datetime"))
    existing = read_partitions(spark, table_path)
    if existing is not None:
        dates = F.broadcast(incoming.select("issue_date").distinct())
        incoming = incoming.unionByName(existing.join(dates, "issue_date").select(*incoming.columns))
    merged = incoming.dropDuplicates(["alarm_id"]).checkpoint()
    replace_partitions(merged, table_path, "issue_date")
    found = read_partitions(spark, table_path)
    return merged.select(*ALARM_COLUMNS) if found is None else found.select(*ALARM_COLUMNS)
