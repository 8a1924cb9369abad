"""Writing curated and report tables as partitioned Parquet and publishing them in the catalog."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for rows whose partition value is null


def _names(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, in order of name."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().toString() for f in found or [])


def _current(spark: SparkSession, path: str) -> dict[str, str]:
    """Name of each part of the table -> run that wrote its current rows, from the newest complete listing."""
    done = _names(spark, f"{path}/listings/*/_SUCCESS")
    if not done:
        return {}
    rows = spark.read.schema("partition string, run string").parquet(done[-1].removesuffix("/_SUCCESS")).collect()
    return {r["partition"]: r["run"] for r in rows}


def _publish(spark: SparkSession, path: str, current: dict[str, str]) -> None:
    """Write a new listing of the current parts; from then on readers use these."""
    started = _names(spark, f"{path}/listings/*")
    number = int(started[-1].rsplit("/", 1)[-1]) + 1 if started else 0
    listing = spark.createDataFrame(list(current.items()), "partition string, run string")
    listing.coalesce(1).write.parquet(f"{path}/listings/{number:010d}")


def read_partitions(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The table that ``replace_partitions`` keeps at ``path``, or None when it has no rows yet.

    With ``schema`` the table is read with those column types, partition columns included; without
    it Spark infers partition column types from the folder names (a week label ``202633`` would come
    back as a number)."""
    folders = [f"{path}/data/run={run}/{part}" for part, run in _current(spark, path).items()]
    if not folders:
        return None
    reader = spark.read.option("basePath", f"{path}/data")
    return (reader if schema is None else reader.schema(schema)).parquet(*folders).drop("run")


def replace_partitions(df: DataFrame, path: str, column: str, emptied: Iterable = ()) -> None:
    """Replace the partitions ``column=value`` present in ``df`` and leave all others untouched.

    The rows go to a new folder, and then a new listing of the current folders is written. Readers use
    the newest complete listing, so a run that stops at any point changes nothing, and the replaced
    files stay for readers still on them. ``emptied`` lists values that have no rows unless ``df`` does.
    """
    spark, run = df.sparkSession, uuid.uuid4().hex
    # Rows of one value go to few files; Spark splits values with very many rows.
    df.hint("rebalance", column).write.partitionBy(column).parquet(f"{path}/data/run={run}")
    current = _current(spark, path)
    for value in emptied:
        current.pop(f"{column}={NULL_FOLDER if value is None else value}", None)
    current |= {name.rsplit("/", 1)[-1]: run for name in _names(spark, f"{path}/data/run={run}/{column}=*")}
    _publish(spark, path, current)


def add_part(df: DataFrame, path: str, name: str, instead_of: Iterable[str] = ()) -> None:
    """Add rows to a table as a part of that name, which replaces an earlier one of the name and the parts ``instead_of``."""
    spark, run = df.sparkSession, uuid.uuid4().hex
    df.write.parquet(f"{path}/data/{run}")
    dropped = {name, *instead_of}
    _publish(spark, path, {k: v for k, v in _current(spark, path).items() if k not in dropped} | {name: run})


def read_parts(spark: SparkSession, path: str, schema: StructType) -> tuple[list[str], DataFrame]:
    """The names of all parts that ``add_part`` keeps at ``path``, and their rows."""
    current = _current(spark, path)
    if not current:
        return [], spark.createDataFrame([], schema)
    return list(current), spark.read.schema(schema).parquet(*[f"{path}/data/{run}" for run in current.values()])


def store_by_key(tables: dict[str, tuple[DataFrame, str]], path: str, buckets: int) -> None:
    """Store each table (name -> rows and key column) in ``buckets`` buckets of its key, sorted by it.

    Tables that aren't given stay as they are. All given ones change at one moment, with the new listing.
    """
    if not tables:
        return
    spark = next(iter(tables.values()))[0].sparkSession
    current, run = _current(spark, path), uuid.uuid4().hex
    for name, (rows, key) in tables.items():
        # Only a catalog table can be written in buckets; once written, its entry is needed no longer.
        entry = f"{name}_{run}"
        dealt = rows.hint("rebalance", buckets, key)
        dealt.write.bucketBy(buckets, key).sortBy(key).option("path", f"{path}/data/{name}/{run}").saveAsTable(entry)
        spark.sql(f"DROP TABLE {entry}")
        current[name] = f"{run}/{buckets}"
    _publish(spark, path, current)


def read_by_key(spark: SparkSession, path: str, name: str, key: str, schema: StructType) -> DataFrame | None:
    """A table that ``store_by_key`` keeps at ``path``, or None. Joins and aggregates by its key read it without a shuffle."""
    current = _current(spark, path).get(name)
    if current is None:
        return None
    run, buckets = current.split("/")
    entry, location = f"{name}_{run}", f"{path}/data/{name}/{run}".replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {entry} ({schema.toDDL()}) USING parquet"
        f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    return spark.table(entry)


def publish_table(spark: SparkSession, name: str, path: str, schema: StructType) -> None:
    """Point the catalog table ``name`` at the Parquet folder ``path``.

    A metadata-only swap: readers of ``name`` see the old folder until the swap and the new one
    after it, never a half-written table. A table of another schema is not changed but refused.
    """
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path, "parquet", schema)
        return
    if spark.table(name).schema.simpleString() != schema.simpleString():
        raise ValueError(f"{name} has other columns: publish to another database, or drop the table first")
    quoted = path.replace("'", "\\'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{quoted}'")
    spark.sql(f"REFRESH TABLE {name}")


def row_counts(frames: dict[str, DataFrame], label: str = "name") -> DataFrame:
    """One row per frame: its label and its row count, computed by Spark."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(k).alias(label), "rows") for k, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
