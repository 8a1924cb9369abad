"""The tables that describe a run, stored in buckets of its id.

Reports join these tables on the run id again and again. Read from an export, every such join moves its rows to
bring equal ids together; in the store they already lie together, and each bucket is joined where it is.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waferline.operators.core import row_hash
from waferline.sources.schemas import SCHEMAS
from waferline.sources.sinks import read_by_key, store_by_key
from waferline.sources.tables import Tables

#: The stored tables and their column with the run id.
RUN_KEYS = {
    "wf_instance": "id_", "spc_sample": "instance_id", "wf_variable": "processinstance_",
    "instance_status": "instance_id", "output_param": "instance_id",
}


def _contents(rows: DataFrame) -> tuple:
    """Number of rows and sum of their hashes, which differ if any row does."""
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(row_hash(rows.columns).cast("decimal(38,0)"))).first())


def store_runs(spark: SparkSession, t: Mapping[str, DataFrame], path: str, buckets: int) -> Tables:
    """Bring the store at ``path`` in line with the source tables and return the stored tables.

    Every source row is kept once per occurrence. Only tables whose rows differ from the stored ones are
    written, and all of them change at one moment, so a stopped run changes nothing. Choose so many buckets that one
    of the largest table fits the memory of a task, and at least ``spark.sql.shuffle.partitions``: where a stored table
    meets rows that have to move, Spark else moves both.
    """
    changed = {}
    for name, key in RUN_KEYS.items():
        rows, stored = t[name].select(*SCHEMAS[name].names), read_by_key(spark, path, name, key, SCHEMAS[name])
        if stored is None or _contents(rows) != _contents(stored):
            changed[name] = rows, key
    store_by_key(changed, path, buckets)
    return with_stored_runs(spark, Tables(spark), path)


def with_stored_runs(spark: SparkSession, t: Tables, path: str) -> Tables:
    """The source tables with those of the runs read from the store. A table that isn't stored yet is read from its source."""
    stored = {name: read_by_key(spark, path, name, key, SCHEMAS[name]) for name, key in RUN_KEYS.items()}
    return t.with_frames(**{name: rows for name, rows in stored.items() if rows is not None})


def stored_run_counts(t: Mapping[str, DataFrame]) -> DataFrame:
    """Of each stored table the rows, the distinct run ids, and those of them that ``wf_instance`` lacks."""
    known = t["wf_instance"].select(F.col("id_").alias("run"), F.lit(True).alias("known")).distinct()

    def counts(name: str, key: str) -> DataFrame:
        runs = t[name].groupBy(F.col(key).alias("run")).agg(F.count(F.lit(1)).alias("n"))
        return runs.join(known, "run", "left").agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"), F.count("run").alias("runs"),
            F.count(F.when(F.col("known").isNull(), F.col("run"))).alias("unknown_runs"),
        ).select(F.lit(name).alias("table_name"), "row_count", "runs", "unknown_runs")

    return reduce(DataFrame.unionByName, (counts(*item) for item in RUN_KEYS.items()))
