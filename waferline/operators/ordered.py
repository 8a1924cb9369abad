"""Order-dependent operators that stay parallel when one key holds a large share of the rows.

A window partitioned by the key alone would put every row of a hot key (a looping workflow token,
a tool raising a tenth of all alarms) into one task. Instead the rows are range-partitioned on
(key, order columns): Spark samples the data to pick the boundaries, so a hot key is split into
several contiguous ordered chunks (or, where the order is one of time, the rows are split by hour). Windows then
run per (key, chunk), which is bounded by the chunk size, and only the few rows at chunk boundaries (at most two per key and chunk) meet again in a
second, small step that stitches the chunks together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"


def range_chunks(df: DataFrame, keys: Sequence[str], order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Tag rows with ``_chunk``: the range partition holding them, ordered by (keys, order)."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *[F.col(c) for c in (*keys, *order)]).withColumn(CHUNK, F.spark_partition_id())


def collapse_paths(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    label: str,
    sep: str = ">",
    partitions: int | None = None,
    same: str | None = None,
) -> DataFrame:
    """Per key, the labels in order joined by ``sep``, with consecutive repeats collapsed.

    Rows repeat if they are equal in ``same`` (by default the label itself), which is never null.

    Returns (key, path). Inside each chunk a lag drops repeats; each chunk then becomes one string
    with its first and last label, and per key the chunk strings are glued in order, dropping a
    chunk's first label when it repeats the previous chunk's last one.
    """
    rows = df.select(key, *order, label, F.col(same or label).cast("string").alias("_same"))
    c = range_chunks(rows, [key], order, partitions)
    w = Window.partitionBy(key, CHUNK).orderBy(*order)
    c = c.withColumn("_prev", F.lag("_same").over(w)).filter(F.col("_prev").isNull() | (F.col("_prev") != F.col("_same")))
    packed = F.array_sort(F.collect_list(F.struct(*[F.col(o) for o in order], F.col(label).alias("_l"), "_same")))
    pieces = c.groupBy(key, CHUNK).agg(packed.alias("_items"))
    labels = F.transform("_items", lambda x: x["_l"])
    pieces = pieces.select(
        key,
        F.col("_items")[0].alias("_first_item"),
        F.element_at("_items", 1)["_same"].alias("_first"),
        F.element_at("_items", -1)["_same"].alias("_last"),
        F.array_join(labels, sep).alias("_path"),
        F.array_join(F.slice(labels, 2, F.greatest(F.size(labels) - 1, F.lit(0))), sep).alias("_rest"),
        (F.size(labels) > 1).alias("_has_rest"),
    )
    chunks = pieces.groupBy(key).agg(
        F.array_sort(
            F.collect_list(F.struct("_first_item", "_first", "_last", "_path", "_rest", "_has_rest"))
        ).alias("_chunks")
    )
    start = F.struct(F.lit("").alias("path"), F.lit(None).cast("string").alias("last"), F.lit(True).alias("empty"))

    def glue(acc: Column, x: Column) -> Column:
        repeat = acc["last"] == x["_first"]
        addition = (
            F.when(acc["empty"], x["_path"])
            .when(repeat & x["_has_rest"], F.concat(F.lit(sep), x["_rest"]))
            .when(repeat, F.lit(""))
            .otherwise(F.concat(F.lit(sep), x["_path"]))
        )
        return F.struct(F.concat(acc["path"], addition).alias("path"), x["_last"].alias("last"), F.lit(False).alias("empty"))

    return chunks.select(key, F.aggregate("_chunks", start, glue)["path"].alias("path"))


def sessionize(df: DataFrame, key: str, ts: str, tiebreak: str, gap_seconds: int, tag: str) -> DataFrame:
    """Split each key's rows, ordered by (ts, tiebreak), into sessions: maximal runs in which every
    row follows the previous one by at most ``gap_seconds``.

    Returns (key, session_start, session_end, rows, tags) where ``tags`` holds the distinct values of
    column ``tag``. Sessions are found within each hour, so a hot key spreads over its hours; the first and
    last one of each hour are then merged with their neighbours. Hours don't depend on how Spark deals the
    rows out, so both steps see the same sessions even if the rows are read twice.
    """
    gap = F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    c = df.select(key, ts, tiebreak, tag).withColumn(CHUNK, F.date_trunc("hour", ts))
    w = Window.partitionBy(key, CHUNK).orderBy(ts, tiebreak)
    c = c.withColumn("_prev", F.lag(ts).over(w))
    c = c.withColumn("_new", F.when(F.col("_prev").isNull() | (F.col(ts) > F.col("_prev") + gap), 1).otherwise(0))
    c = c.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    frags = c.groupBy(key, CHUNK, "_sid").agg(
        F.min(ts).alias("session_start"),
        F.max(ts).alias("session_end"),
        F.count(F.lit(1)).alias("rows"),
        F.collect_set(tag).alias("tags"),
    )
    last = Window.partitionBy(key, CHUNK)
    frags = frags.withColumn("_edge", (F.col("_sid") == 1) | (F.col("_sid") == F.max("_sid").over(last)))
    inner = frags.filter(~F.col("_edge")).select(key, "session_start", "session_end", "rows", "tags")
    edge = frags.filter(F.col("_edge"))
    we = Window.partitionBy(key).orderBy("session_start", CHUNK, "_sid")
    edge = edge.withColumn("_prev_end", F.lag("session_end").over(we))
    edge = edge.withColumn(
        "_new",
        F.when(F.col("_prev_end").isNull() | (F.col("session_start") > F.col("_prev_end") + gap), 1).otherwise(0),
    )
    edge = edge.withColumn("_gid", F.sum("_new").over(we.rowsBetween(Window.unboundedPreceding, 0)))
    merged = edge.groupBy(key, "_gid").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("rows").alias("rows"),
        F.array_distinct(F.flatten(F.collect_list("tags"))).alias("tags"),
    )
    return inner.unionByName(merged.drop("_gid"))


def along_time(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    total: Sequence[str] = (),
    greatest: Sequence[str] = (),
    least: Sequence[str] = (),
) -> DataFrame:
    """Sum up, for each row, what comes before and after it among the rows of its key.

    ``order`` starts with a timestamp that is never null; keys may be null. Adds ``total_<c>`` and
    ``greatest_<c>`` over the earlier rows of the key and ``least_<c>`` over the later ones. Rows are
    compared only with those of the same hour, and hours by one row each, so a hot key spreads over its hours.
    """

    def around(by: Sequence[str], columns: Sequence[str]) -> dict[str, Column]:
        w = Window.partitionBy(*by)
        # Later rows are read as earlier ones in descending order: such frames grow row by row.
        before = w.orderBy(*columns).rowsBetween(Window.unboundedPreceding, -1)
        after = w.orderBy(*[F.desc(c) for c in columns]).rowsBetween(Window.unboundedPreceding, -1)
        return (
            {f"total_{c}": F.coalesce(F.sum(c).over(before), F.lit(0)) for c in total}
            | {f"greatest_{c}": F.max(c).over(before) for c in greatest}
            | {f"least_{c}": F.min(c).over(after) for c in least}
        )

    rows = df.withColumn("_hour", F.date_trunc("hour", order[0]))
    hours = rows.groupBy(*keys, "_hour").agg(
        *[F.sum(c).alias(c) for c in total], *[F.max(c).alias(c) for c in greatest], *[F.min(c).alias(c) for c in least]
    )
    other = {name: value.alias(f"_{name}") for name, value in around(keys, ["_hour"]).items()}
    hours = hours.select(*[F.col(k).alias(f"_key_{k}") for k in keys], F.col("_hour").alias("_key_hour"), *other.values())
    rows = rows.withColumns(around([*keys, "_hour"], order))
    same = F.col("_hour") == F.col("_key_hour")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    both = {"total": lambda a, b: a + b, "greatest": F.greatest, "least": F.least}
    return rows.join(hours, same).select(
        *df.columns, *[both[n.split("_")[0]](F.col(n), F.col(f"_{n}")).alias(n) for n in other]
    )
