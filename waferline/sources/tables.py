"""Reading the source tables and publishing reports as views."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waferline.session import file_state
from waferline.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, *, check: bool = False) -> DataFrame:
    """Read one source table with its declared schema.

    With ``check`` the file's own schema (footer metadata only, no data scan) must hold every
    declared column with the declared type; otherwise a missing column would silently read as NULL.
    """
    schema = SCHEMAS[name]
    path = table_path(root, name)
    if check:
        found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
        for field in schema.fields:
            if field.name not in found:
                raise SchemaMismatch(f"{name}: column {field.name} is missing from {path}")
            if found[field.name] != field.dataType:
                raise SchemaMismatch(
                    f"{name}: column {field.name} is {found[field.name].simpleString()}, "
                    f"declared {field.dataType.simpleString()}"
                )
    return spark.read.schema(schema).parquet(path)


class Tables(Mapping[str, DataFrame]):
    """Lazy map from table name to DataFrame.

    By default tables are read from Parquet files ``<root>/<name>.parquet``; ``frames`` overrides
    single tables, which lets tests and jobs feed curated or in-memory inputs to the same reports.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in SCHEMAS or self.root is None:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __iter__(self):
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def with_frames(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, merged)


def catalog_tables(spark: SparkSession, names: Iterable[str] | None = None, prefix: str = "") -> Tables:
    """Tables resolved from the session catalog (views or tables named ``prefix + name``)."""
    return Tables(spark, None, {name: spark.table(prefix + name) for name in (names or SCHEMAS)})


def publish_view(df: DataFrame, name: str, *, replace: bool = True, global_view: bool = False) -> DataFrame:
    """Publish a report as a named view; ``replace`` swaps any earlier definition."""
    if global_view:
        (df.createOrReplaceGlobalTempView if replace else df.createGlobalTempView)(name)
    else:
        (df.createOrReplaceTempView if replace else df.createTempView)(name)
    return df


# Newest status update per session and status table, keyed by its plan and the state of its files, so the reports
# of one export scan the column once and a rewritten export is scanned again.
_newest_status_update: dict[tuple, object] = {}


def sources_as_of(spark: SparkSession, tables: Mapping[str, DataFrame]):
    """Snapshot time of a source export: midnight after the newest application status update.

    The quality application writes ``instance_status`` last in each export, so the end of the day of
    its newest update is the moment the snapshot describes. A session setting
    ``spark.waferline.asOf`` takes precedence.
    """
    import datetime as dt

    configured = spark.conf.get("spark.waferline.asOf", None)
    if configured:
        return dt.datetime.fromisoformat(configured)
    status = tables["instance_status"]
    key = (id(spark), status.semanticHash(), file_state(status))
    if key not in _newest_status_update:
        _newest_status_update[key] = status.agg(F.max("updated_at").alias("t")).first()["t"]
    newest = _newest_status_update[key]
    if newest is None:
        return dt.datetime.now(dt.UTC).replace(tzinfo=None)
    return dt.datetime.combine(newest.date() + dt.timedelta(days=1), dt.time())
