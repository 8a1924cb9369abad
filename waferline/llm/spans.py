"""Columns that summarise found spans (structs of kind, start and end, sorted by start)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def written(spans: str | Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of(spans: str, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(list(kinds)))


def summary(found: DataFrame, kinds: Sequence[str], spans: str) -> DataFrame:
    """doc_id, the number of spans of each base kind, a digest of those spans, and all spans as text."""
    return found.select(
        "doc_id",
        *[F.size(_of(spans, [kind])).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(written(_of(spans, kinds)), 256).alias("base_sha256"),
        written(spans).alias("spans"),
    )
