"""Reusable DataFrame steps: pivots, latest row per key, row multiplicity, reconciliation, unions
and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waferline.session import file_state

# A dimension side is broadcast only when one bounded pass proves it has at most this many rows
# and, laid out as Spark rows, at most this many bytes; larger sides are left to the planner
# (sort-merge join, or a runtime broadcast chosen by AQE from measured shuffle sizes).
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024

# Bytes of one value of a fixed-width type.
_FIXED_BYTES = {
    T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.FloatType: 4, T.DateType: 4,
    T.LongType: 8, T.DoubleType: 8, T.TimestampType: 8, T.TimestampNTZType: 8, T.DecimalType: 16,
}

# Proven decisions per session, keyed by the side's semantic plan and the state of the files it reads, so a
# dimension used by several steps of one report is measured once and a rewritten file is measured
# again.
_decisions: dict[tuple, bool] = {}


def _value_bytes(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    dt = field.dataType
    if isinstance(dt, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(c), F.lit(0))
    if isinstance(dt, (T.ArrayType, T.MapType, T.StructType)):
        return F.coalesce(F.octet_length(F.to_json(c)), F.lit(0))
    return F.lit(_FIXED_BYTES.get(type(dt), 16))


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """Hint a broadcast for a dimension side whose row count and size are checked to be small.

    The check is one job over at most ``max_rows + 1`` rows of the side: it counts them and sums
    their value bytes plus a row header and one word per column, which bounds the size of the
    rows Spark would ship to every executor. Call it on dimension tables only, never on a
    fact-sized input.
    """
    if df.isStreaming:
        return df
    key = (id(df.sparkSession), df.semanticHash(), file_state(df), max_rows, max_bytes)
    small = _decisions.get(key)
    if small is None:
        fields = df.schema.fields
        per_row = 16 + 8 * len(fields)
        value_bytes = sum((_value_bytes(f) for f in fields), F.lit(0)) if fields else F.lit(0)
        n, total = df.limit(max_rows + 1).agg(
            F.count(F.lit(1)), F.coalesce(F.sum(value_bytes.cast("long")), F.lit(0))
        ).first()
        small = n <= max_rows and total + n * per_row <= max_bytes
        _decisions[key] = small
    return F.broadcast(df) if small else df


def row_hash(columns: Sequence[str]) -> Column:
    """A 64-bit hash of a row, in which a null counts as a value of its column."""
    return F.xxhash64(*[c for name in columns for c in (F.col(name), F.col(name).isNull())])


def pivot_greatest(
    df: DataFrame,
    key: str,
    name_col: str,
    value_col: str,
    names: Sequence[str],
    aliases: Sequence[str] | None = None,
) -> DataFrame:
    """Name/value rows to one row per key with one column per listed name.

    Each column is the greatest value in binary order over the key's rows of that name (NULL if none
    or all NULL), so repeated rows do not matter. Rows of other names are filtered out before the
    aggregate; the explicit name list spares Spark a discovery job. The aggregate is split into
    partial and final phases, so a key with very many rows is combined map-side.
    """
    aliases = list(aliases or names)
    pivoted = (
        df.select(key, name_col, value_col)
        .filter(F.col(name_col).isin(list(names)))
        .groupBy(key)
        .pivot(name_col, list(names))
        .agg(F.max(value_col))
    )
    return pivoted.select(key, *[F.col(f"`{n}`").alias(a) for n, a in zip(names, aliases)])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest in ``order`` (later columns break ties).

    Written as ``max(struct(order..., rest...))`` so it is an aggregate with a map-side partial
    phase instead of a window that would sort a hot key's rows in a single task. Rows whose first
    order column is NULL should be filtered out by the caller.
    """
    cols = df.columns
    rest = [c for c in cols if c not in keys and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_latest")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*[F.col(k) for k in keys], *[F.col(f"_latest.{c}").alias(c) for c in list(order) + rest]).select(
        *cols
    )


def row_multiplicity(df: DataFrame, key: str, alias: str = "n") -> DataFrame:
    """Rows per key, to stand in for a left join that only repeats rows."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(alias))


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times (at least once), then drop the count.

    Equivalent to a left join with a relation holding ``count_col`` rows per key, but the other side
    is pre-aggregated to one row per key, so the join is many-to-one and skew-free.
    """
    n = F.greatest(F.coalesce(F.col(count_col), F.lit(1)), F.lit(1))
    return df.withColumn("_rep", F.explode(F.sequence(F.lit(1), n))).drop("_rep", count_col)


def full_outer_reconcile(
    left: DataFrame, right: DataFrame, keys: Sequence[str], right_keys: Sequence[str] | None = None
) -> DataFrame:
    """Full outer join on plain equality of ``keys`` (a NULL key never matches), then each key is
    the first non-NULL of the two sides. Non-key columns keep their own names; the caller makes
    them distinct."""
    right_keys = list(right_keys or keys)
    lk = {k: f"_l_{i}" for i, k in enumerate(keys)}
    rk = {k: f"_r_{i}" for i, k in enumerate(right_keys)}
    lt = left.select(*[F.col(c).alias(lk.get(c, c)) for c in left.columns])
    rt = right.select(*[F.col(c).alias(rk.get(c, c)) for c in right.columns])
    cond = None
    for a, b in zip(keys, right_keys):
        term = F.col(lk[a]) == F.col(rk[b])
        cond = term if cond is None else cond & term
    joined = lt.join(rt, cond, "full")
    merged = [F.coalesce(F.col(lk[a]), F.col(rk[b])).alias(a) for a, b in zip(keys, right_keys)]
    others = [c for c in joined.columns if c not in lk.values() and c not in rk.values()]
    return joined.select(*merged, *others)


def align(df: DataFrame, layout: Sequence[tuple[str, T.DataType, str | Column | None]]) -> DataFrame:
    """Project ``df`` onto a layout of (output name, type, source column or NULL)."""
    cols = []
    for name, dtype, source in layout:
        if source is None:
            cols.append(F.lit(None).cast(dtype).alias(name))
        else:
            src = F.col(source) if isinstance(source, str) else source
            cols.append(src.cast(dtype).alias(name))
    return df.select(*cols)


def union_distinct(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack frames of one layout by position and remove duplicate rows (NULLs compare equal)."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.union(f)
    return out.distinct()
