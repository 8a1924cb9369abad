"""The workflow log and the alarm feed, stored by day.

Spark can't skip parts of a Parquet file by wall-clock time, so a report on the last hour or weeks would read
every event. In the store each day is a partition, and such a report reads only its own days.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waferline.operators.core import row_hash
from waferline.sources.sinks import read_partitions, replace_partitions
from waferline.sources.tables import Tables

# Stored tables and the time that decides on a row's day.
EVENT_TIMES = {"wf_log": "leave_", "alarm_history": "issue_datetime"}
DAY = "event_day"


def on_days(events: DataFrame, first: dt.datetime, last: dt.datetime | None = None) -> DataFrame:
    """The stored days from ``first`` to ``last``; events that aren't stored by day are left as they are."""
    if DAY not in events.columns:
        return events
    kept = events.filter(F.col(DAY) >= F.lit(first.date()))
    kept = kept if last is None else kept.filter(F.col(DAY) <= F.lit(last.date()))
    return kept.drop(DAY)


def _by_day(events: DataFrame, time: str) -> DataFrame:
    return events.withColumn(DAY, F.to_date(time))


def _contents(events: DataFrame) -> DataFrame:
    """Rows of each day and the sum of their hashes, which tells apart days that differ in any row."""
    hashes = F.sum(row_hash([c for c in events.columns if c != DAY]).cast("decimal(38,0)"))
    return events.groupBy(DAY).agg(F.count(F.lit(1)).alias("row_count"), hashes.alias("hashes"))


def store_events(spark: SparkSession, t: Mapping[str, DataFrame], path: str) -> DataFrame:
    """Bring the store at ``path`` in line with the source tables and return its days.

    Every source row is kept once per occurrence, rows without a time under a null day. Only days whose rows
    differ from the stored ones are written, and a table changes at one moment, so a stopped run loses nothing.
    """
    for name, time in EVENT_TIMES.items():
        events = _by_day(t[name], time)
        stored = read_partitions(spark, os.path.join(path, name), events.schema)
        wanted = _contents(events)
        if stored is None:
            replace_partitions(events, os.path.join(path, name), DAY)
            continue
        present = _contents(stored.select(*events.columns))
        differing = wanted.exceptAll(present).unionByName(present.exceptAll(wanted)).select(DAY).distinct()
        days = [r[DAY] for r in differing.collect()]  # at most one value for each day of the history
        if days:
            changed = F.col(DAY).isin([d for d in days if d is not None])
            changed = changed | F.col(DAY).isNull() if None in days else changed
            replace_partitions(events.filter(changed), os.path.join(path, name), DAY, emptied=days)
    return stored_days(spark, t, path)


def stored_days(spark: SparkSession, t: Mapping[str, DataFrame], path: str) -> DataFrame:
    """Each stored day of each table, with its number of rows and its first and last time."""
    days = [
        _by_day(_stored(spark, t, path, name, t[name].limit(0)).drop(DAY), time).groupBy(F.lit(name).alias("table_name"), F.col(DAY).alias("day")).agg(
            F.count(F.lit(1)).alias("row_count"), F.min(time).alias("first_time"), F.max(time).alias("last_time")
        )
        for name, time in EVENT_TIMES.items()
    ]
    return days[0].unionByName(days[1])


def _stored(spark: SparkSession, t: Mapping[str, DataFrame], path: str, name: str, missing: DataFrame) -> DataFrame:
    """An event table as stored, or ``missing`` where nothing is."""
    events = _by_day(t[name], EVENT_TIMES[name])
    stored = read_partitions(spark, os.path.join(path, name), events.schema)
    return missing if stored is None else stored.select(*events.columns)


def with_stored_events(spark: SparkSession, t: Tables, path: str) -> Tables:
    """The source tables with both event tables read from the store, for reports on recent time.

    A table that isn't stored yet is read from its source.
    """
    return t.with_frames(**{name: _stored(spark, t, path, name, t[name]) for name in EVENT_TIMES})
