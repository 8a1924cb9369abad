"""Exact top-k inner products by norm order, rotated partial sums and Cauchy-Schwarz bounds.

Vectors are rotated by the singular vectors of a sample, which moves most of their length into the
first dimensions. Candidates are split into bands of descending length. The longest ones give each query
a first k-th best score; a query then visits only bands whose greatest length can still reach it.
Within a band blocks of candidates are taken by descending length, and a pair is multiplied out only if
its partial sum plus the product of both remaining lengths reaches the query's k-th best score so far.
The rotation and the bands steer the pruning only; the result doesn't depend on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferline.llm.batches import stored

#: Vectors that the rotation is fitted on, and longest vectors that give the first bounds.
SAMPLE, SEEDS = 10_000, 4096
#: Candidates and queries that one task holds together, about.
BAND_ROWS, QUERY_ROWS = 32_768, 32_768
#: Bands of length at most; larger tables have more rows in each, dealt out to several tasks.
BANDS = 64
BLOCK = 4096


def whole_numbers(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id, floor(scale * x) of every component, and the length; vectors that are null, hold a null or
    non-finite component, or have no vec_id are left out."""
    usable = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    return vectors.filter(usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v")
    ).withColumn("norm", F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)))


def _matrix(column, width: int) -> np.ndarray:
    """Integer vectors as rows; shorter ones are filled with zeros, which changes no product."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _best(k: int, *found: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of (query, id, score) triples the k best of each query, ties to the smaller id."""
    q, ids, scores = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((ids, -scores, q))
    q, ids, scores = q[order], ids[order], scores[order]
    start = np.flatnonzero(np.r_[True, q[1:] != q[:-1]]) if len(q) else np.empty(0, int)
    keep = np.arange(len(q)) - np.repeat(start, np.diff(np.r_[start, len(q)])) < k
    return q[keep], ids[keep], scores[keep]


def search(query_ids, queries, floors, ids, vectors, turn, k: int):
    """The k best of one band for each query, as (query row, vec_id, score).

    ``floors``: the score a pair must reach for each query; ties with it count.
    """
    order = np.argsort(-np.einsum("ij,ij->i", vectors.astype(float), vectors), kind="stable")
    ids, vectors = ids[order], vectors[order]
    head = max(1, turn.shape[1] // 4)
    rotated = queries @ turn
    rest = np.sqrt((rotated[:, head:] ** 2).sum(1))
    length = np.sqrt((rotated**2).sum(1))
    # Products of whole numbers are exact as floats below 2 ** 53, and far faster.
    safe = length.max(initial=0) * np.sqrt((vectors[:1].astype(float) ** 2).sum()) < 2**52
    exact = queries.astype(float) if safe else queries
    empty = np.empty(0, np.int64)
    best, floors = (empty, empty, empty), floors.copy()
    for at in range(0, len(ids), BLOCK):
        block, names = vectors[at:at + BLOCK], ids[at:at + BLOCK]
        side = block @ turn
        reach = length * np.sqrt((side[0] ** 2).sum()) * (1 + 1e-9) + 1e-3
        live = np.flatnonzero(reach >= floors)
        if not len(live):
            break
        slack = np.sqrt((side[:, head:] ** 2).sum(1))
        for some in np.array_split(live, len(live) // 1024 + 1):
            bound = rotated[some, :head] @ side[:, :head].T + rest[some, None] * slack
            near = bound * (1 + np.sign(bound) * 1e-9) + 1e-3 >= floors[some, None]
            columns = np.flatnonzero(near.any(0))
            scores = exact[some] @ block[columns].astype(exact.dtype).T
            i, j = np.nonzero(near[:, columns] & (scores >= floors[some, None]))
            scores, i, j = scores[i, j].astype(np.int64), some[i], columns[j]
            other = query_ids[i] != names[j]
            best = _best(k, best, (i[other], names[j[other]], scores[other]))
        q, _, scores = best
        last = np.flatnonzero(np.r_[q[1:] != q[:-1], True]) if len(q) else empty
        full = last[np.bincount(q, minlength=len(floors))[q[last]] >= k] if len(q) else empty
        floors[q[full]] = np.maximum(floors[q[full]], scores[full])
    return best


def _numbers(values: list, kind: str = "long"):
    """An array column of the same numbers in every row."""
    return F.array(*map(F.lit, values)).cast(f"array<{kind}>")


def _sizes(rows: DataFrame, column: str, count: int) -> list[int]:
    """Rows of each number below ``count`` in a column."""
    found = {r[column]: r["count"] for r in rows.groupBy(column).count().collect()}
    return [found.get(i, 0) for i in range(count)]


def query_groups(sizes: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Deal queries into groups of about QUERY_ROWS, those that reach far apart from the others.

    ``sizes``: queries by the last band that they reach. For each band: the first group of these queries, into how
    many groups they are dealt, and how many groups hold queries that reach the band. Those are the first ones,
    so a candidate is copied to no other.
    """
    first, shares, reached = [0] * len(sizes), [1] * len(sizes), [0] * len(sizes)
    groups = held = 0
    for band in reversed(range(len(sizes))):
        if sizes[band]:
            if not groups or held + sizes[band] > QUERY_ROWS:
                shares[band], held = -(-sizes[band] // QUERY_ROWS), 0
                groups += shares[band]
            first[band] = groups - shares[band]
            held += sizes[band]
        reached[band] = groups
    return first, shares, reached


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """query_id, rank, vec_id and score of the k vectors with the highest inner product.

    Both tables have vec_id and embedding; components count as floor(scale * x). A query's own vec_id is
    no candidate. Fewer than k candidates are all returned; ties go to the smaller vec_id. Unusable
    vectors and rows without a vec_id take no part, and empty tables give no rows. Queries that repeat a
    vec_id are one query, that of the greatest vector; candidates that repeat one are each a candidate.
    Vectors of unequal length are compared over the dimensions both have.
    """
    rows = stored(whole_numbers(vectors, scale), "vectors")
    asked = whole_numbers(queries, scale)
    n, width = rows.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    width = max(1, width or 0, asked.agg(F.max(F.size("v"))).first()[0] or 0)
    asked = asked.groupBy("vec_id").agg(F.max(F.struct("v", "norm")).alias("one")).select("vec_id", "one.*")
    sample = _matrix(rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("v").toArrow().column("v"), width)
    turn = np.linalg.eigh(sample.T.astype(float) @ sample)[1][:, ::-1]
    seeds = rows.orderBy(F.desc("norm"), "vec_id").limit(SEEDS).select("vec_id", "v").toArrow()
    seed_ids, seeds = seeds.column("vec_id").to_numpy(), _matrix(seeds.column("v"), width)

    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query's k-th best score among the longest vectors."""
        for batch in batches:
            ids, found = np.asarray(batch.column("vec_id")), _matrix(batch.column("v"), width)
            low = np.full(len(ids), -(2**62))
            if len(seed_ids):
                q, _, scores = search(ids, found, low, seed_ids, seeds, turn, k)
                counts = np.bincount(q, minlength=len(ids))
                last = np.cumsum(counts) - 1
                low[counts >= k] = scores[last[counts >= k]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(low)], [*batch.schema.names, "floor"])

    asked = stored(asked.mapInArrow(bounds, "vec_id long, v array<long>, norm double, floor long"), "queries")
    count = min(BANDS, -(-n // BAND_ROWS))
    edges = rows.approxQuantile("norm", [i / count for i in range(1, count)], 0.1 / count) if count > 1 else []
    edges = sorted(set(edges), reverse=True)
    rows = rows.withColumn("band", F.size(F.filter(_numbers(edges, "double"), lambda e: e > F.col("norm"))))
    longest = _numbers([float("inf"), *edges], "double")
    # The greatest length of a band falls from one to the next, so a query reaches the first bands only.
    reaches = lambda top: (top * F.col("norm") * (1 + 1e-9) + 1e-3 >= F.col("floor")) | (F.col("norm") == 0)
    asked = asked.withColumn("last", F.size(F.filter(longest, reaches)) - 1)
    parts = [max(1, -(-size // BAND_ROWS)) for size in _sizes(rows, "band", len(edges) + 1)]
    first, shares, groups = query_groups(_sizes(asked, "last", len(edges) + 1))

    def dealt(into):
        return F.pmod(F.xxhash64("vec_id"), into)

    asked = (
        asked.withColumn("group", F.get(_numbers(first), F.col("last")) + dealt(F.get(_numbers(shares), F.col("last"))))
        .withColumn("band", F.explode(F.sequence(F.lit(0), F.col("last"))))
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.get(_numbers(parts), F.col("band")) - 1)))
    )
    rows = (
        rows.withColumn("part", dealt(F.get(_numbers(parts), F.col("band"))))
        .withColumn("groups", F.get(_numbers(groups), F.col("band"))).filter("groups > 0")
        .withColumn("group", F.explode(F.expr("sequence(0L, groups - 1)")))
    )

    def cell(found: pa.Table, band: pa.Table) -> pa.Table:
        names = ("query_id", "vec_id", "score")
        if not found.num_rows or not band.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in names})
        ids = found.column("vec_id").to_numpy()
        q, v, s = search(
            ids, _matrix(found.column("v"), width), found.column("floor").to_numpy(),
            band.column("vec_id").to_numpy(), _matrix(band.column("v"), width), turn, k,
        )
        return pa.table(dict(zip(names, (ids[q], v, s))))

    keys = ("group", "band", "part")
    best = asked.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(cell, "query_id long, vec_id long, score long")
    ranked = best.withColumn("rank", F.expr("row_number() over (partition by query_id order by score desc, vec_id)"))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
