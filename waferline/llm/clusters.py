"""Exact centroid clustering (Lloyd's rounds) over vectors laid out along a Hilbert curve.

Vectors are sorted along a Hilbert curve through their main directions, so neighbours in space lie together,
and written as blocks with the least and greatest value of each component. In each round the distances
from a block's box to the centroids tell which of them can be the nearest to any of its vectors. A block left with one
centroid is assigned whole, by its stored sums; otherwise its vectors are compared with those
left. The curve and the blocks steer this pruning only; the result is that of comparing every pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waferline.llm.batches import stored

#: Vectors that the main directions are fitted on, directions that the curve runs through, and its bits in each.
SAMPLE, DIRECTIONS, BITS = 10_000, 8, 7
#: Vectors of a block.
BLOCK = 256
#: Components beyond this can't be told apart in sums and squared distances of 64 bits.
GREATEST = 2**27


def whole_vectors(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """vec_id and ``floor(scale * x)`` of every component x of the vectors that can be clustered.

    Left out are vectors that are null, have another number of components, or hold one that is null, not
    finite, or 2 ** 27 or more in size after scaling.
    """
    v = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    usable = (F.size("embedding") == width) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < GREATEST)
    )
    return vectors.filter(F.col("embedding").isNotNull() & usable).select("vec_id", v.alias("v"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each point, of whole coordinates below 2 ** bits, on the Hilbert curve (at most 63 bits in all).

    After J. Skilling, "Programming the Hilbert curve" (2004): rotations and reflections of each bit plane
    are undone from the highest one down, then the coordinates are Gray-decoded and their bits interleaved.
    """
    x = points.T.astype(np.int64).copy()
    n = len(x)
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(n):
            swap = np.where(x[i] & bit, 0, (x[0] ^ x[i]) & (bit - 1))
            x[0] ^= np.where(x[i] & bit, bit - 1, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] & (1 << b), (1 << b) - 1, 0)
    x ^= turned
    keys = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            keys = (keys << 1) | ((x[i] >> b) & 1)
    return keys


def _directions(rows: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Main directions of a sample, and the range of its coordinates along each."""
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("v").toArrow().column("v").combine_chunks()
    points = _matrix(sample, width).astype(float)
    turn = np.linalg.eigh(np.cov(points.T, bias=True).reshape(width, width))[1][:, ::-1][:, :DIRECTIONS]
    along = points @ turn
    return turn, along.min(0), np.maximum(np.ptp(along, 0), 1e-9)


def in_blocks(rows: DataFrame, width: int) -> DataFrame:
    """The vectors (vec_id, v) as blocks of neighbours: ids, vectors, sums, and the box that holds them."""
    turn, low, size = _directions(rows, width)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            along = (_matrix(batch.column("v"), width) @ turn - low) / size
            keys = hilbert_keys(np.clip(along * (1 << BITS), 0, (1 << BITS) - 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys)], ["vec_id", "v", "place"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                some = batch.slice(at, BLOCK)
                points = _matrix(some.column("v"), width)
                lists = (some.column("vec_id").to_pylist(), points.ravel(), points.sum(0), points.min(0), points.max(0))
                yield pa.RecordBatch.from_arrays([pa.array([c], pa.list_(pa.int64())) for c in lists], _BLOCK.names)

    # Equal vectors share a place; their ids spread them over partitions.
    ordered = rows.mapInArrow(placed, "vec_id long, v array<long>, place long").repartitionByRange("place", "vec_id")
    return ordered.sortWithinPartitions("place", "vec_id").mapInArrow(packed, _BLOCK)


_BLOCK = T.StructType([T.StructField(c, T.ArrayType(T.LongType())) for c in ("ids", "vectors", "sums", "low", "high")])


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Centroids that can be the nearest to some point of the box, ties included."""
    nearest = np.maximum(0, np.maximum(low - centroids, centroids - high))
    farthest = np.maximum(np.abs(centroids - low), np.abs(high - centroids))
    return np.flatnonzero((nearest**2).sum(1) <= (farthest**2).sum(1).min())


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each point, ties to the smaller number, and its squared distance."""
    distances = np.stack([((points - c) ** 2).sum(1) for c in centroids], 1)
    best = distances.argmin(1)
    return best, distances[np.arange(len(points)), best]


def _blocks(batches: Iterator[pa.RecordBatch], centroids: np.ndarray):
    """Of each block its ids, vectors and sums, and the numbers of the centroids to compare."""
    for batch in batches:
        for i in range(batch.num_rows):
            ids, vectors, sums, low, high = (c[i].values for c in batch.columns)
            near = candidates(low.to_numpy(), high.to_numpy(), centroids)
            yield ids, vectors.to_numpy().reshape(-1, centroids.shape[1]), sums.to_numpy(), near


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floored means of their vectors; one without vectors stays."""
    width = centroids.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((len(centroids), width), np.int64), np.zeros(len(centroids), np.int64)
        for _, points, whole, near in _blocks(batches, centroids):
            if len(near) == 1:
                sums[near[0]] += whole
                counts[near[0]] += len(points)
            else:
                best = near[nearest(points, centroids[near])[0]]
                for c in near:
                    sums[c] += points[best == c].sum(0)
                counts += np.bincount(best, minlength=len(counts))
        number, part = np.indices((len(centroids), width + 1))
        values = np.c_[sums, counts].ravel()
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (number.ravel(), part.ravel(), values)], ["cluster", "part", "value"])

    # One row for each centroid and component, however many vectors there are.
    totals = blocks.mapInArrow(add_up, "cluster long, part long, value long").groupBy("cluster", "part").agg(
        F.sum(F.col("value").cast("decimal(38,0)")).alias("value")
    )
    found = np.zeros((len(centroids), width + 1), object)
    for r in totals.collect():
        found[r["cluster"], r["part"]] = int(r["value"])
    return np.array([[s // row[-1] for s in row[:-1]] if row[-1] else c.tolist() for row, c in zip(found, centroids)], np.int64)


def cluster(
    vectors: DataFrame, count: int = 8, rounds: int = 10, width: int = 64, scale: int = 1024, seed: int = 3
) -> DataFrame:
    """vec_id, cluster and squared distance of every vector, with figures of its cluster and of all.

    The first centroids are the ``count`` vectors whose ``<seed>:<vec_id>`` has the smallest SHA-256 in hexadecimal. In
    each round every vector goes to its nearest centroid, ties to the smaller number, and centroids move to
    the floored mean of their vectors. Fewer vectors than ``count`` give as many centroids. Unusable vectors (see
    ``whole_vectors``) take no part; none at all give no rows. Repeated ids are vectors of their own; a vector without an id
    is clustered but never a first centroid unless ids are too few.
    """
    rows = stored(whole_vectors(vectors, width, scale), "vectors")
    first = rows.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), "v").limit(count)
    centroids = np.array([r["v"] for r in first.collect()], np.int64).reshape(-1, width)
    result = "vec_id long, cluster int, distance long"
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], f"{result}, cluster_inertia long, inertia long, centroid_sha256 string")
    blocks = stored(in_blocks(rows, width), "blocks")
    for _ in range(rounds):
        moved = _moved(blocks, centroids)
        if (moved == centroids).all():
            break  # every further round would give the same
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, points, _, near in _blocks(batches, centroids):
            best, distance = nearest(points, centroids[near])
            columns = [ids, pa.array(near[best], pa.int32()), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    assigned = blocks.select(*_BLOCK.names).mapInArrow(assign, result)
    inertia = {r["cluster"]: r["d"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    figures = vectors.sparkSession.createDataFrame(
        [(c, d, sum(inertia.values()), digests[c]) for c, d in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(figures), "cluster").select("vec_id", "cluster", "distance", *figures.columns[1:])
