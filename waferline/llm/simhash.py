"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Every distinct fingerprint is dealt to buckets by each of ``max_distance + 1`` equal slices of its
bits: two fingerprints within the distance agree on at least one slice, so they meet in a bucket.
A bucket that holds too many fingerprints is dealt out again by slices of its remaining bits, which
loses no pair either. Within a bucket the fingerprints are sorted by Gray rank, so neighbours share many
bits; groups of neighbours become the nodes of a tree that keep their shared bits only, and two
groups are compared further only while the differences of their shared bits stay within the distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferline.llm.batches import slices, stored, texts
from waferline.operators.graph import connected_components

BITS = 64
#: Fingerprints that a bucket may hold before it is split further.
BUCKET_ROWS = 4096
#: How often a crowded bucket is split. Three splits fix 37 bits; what is still together then is a
#: dense group, which the tree searches whole.
SPLITS = 3
FANOUT = 8


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """Majority bits of the XXH64 hashes (seed 42) of all word shingles, repeats included.

    Upper-case ASCII letters are lowered and words end at ASCII white space. A text of fewer words
    than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(r), 42) for r in runs), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, 65536):
        part = hashes[at:at + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint (as a signed 64-bit number) of every whole text; null: no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = np.array([fingerprint(t, shingle) for t in texts(batch)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(prints)], ["doc_id", "fingerprint"]
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Position of each bit pattern in Gray order, where neighbours differ in one bit."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def near_pairs(bucket: np.ndarray, prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i < j) of one bucket within ``distance`` bits, in blocks.

    Rows are sorted by bucket and Gray rank. ``levels`` holds for each tree level the AND and the OR
    of the fingerprints below a node (where they agree, all share the bit) and its first child.
    """
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    low = high = prints
    levels = [(low, high, None)]
    while len(low) > len(starts):
        place = np.arange(len(low)) - np.repeat(starts, np.diff(np.r_[starts, len(low)]))
        child = np.flatnonzero(place % FANOUT == 0)
        low, high = np.bitwise_and.reduceat(low, child), np.bitwise_or.reduceat(high, child)
        levels.append((low, high, np.r_[child, len(place)]))
        starts = np.searchsorted(child, starts)

    def down(level: int, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if level == 0:
            yield a, b
            return
        first = levels[level][2]
        low, high, _ = levels[level - 1]
        for at in range(0, len(a), 1 << 14):
            x, y = a[at:at + (1 << 14)], b[at:at + (1 << 14)]
            wide, tall = first[x + 1] - first[x], first[y + 1] - first[y]
            which = np.repeat(np.arange(len(x)), wide * tall)
            place = np.arange(len(which)) - np.repeat(np.cumsum(wide * tall) - wide * tall, wide * tall)
            i, j = first[x][which] + place // tall[which], first[y][which] + place % tall[which]
            shared = ~(low[i] ^ high[i]) & ~(low[j] ^ high[j])
            near = np.bitwise_count((low[i] ^ low[j]) & shared) <= distance
            near &= i < j if level == 1 else i <= j
            if near.any():
                yield from down(level - 1, i[near], j[near])

    roots = np.arange(len(low))
    yield from down(len(levels) - 1, roots, roots)


def link(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of each pair; ``parent`` maps every row to the least row of its group."""
    while True:
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return parent
        np.minimum.at(parent, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (up := parent[parent]).tobytes() != parent.tobytes():
            parent = up


def _masks(used: int, parts: int) -> list[int]:
    """``used`` with each of ``parts`` slices of the other bits added."""
    free = [i for i in range(BITS) if not used >> i & 1]
    cuts = [len(free) * k // parts for k in range(parts + 1)]
    return [used | sum(1 << i for i in free[a:b]) for a, b in zip(cuts, cuts[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _buckets(prints: DataFrame, distance: int, limit: int) -> DataFrame:
    """(mask, key, fingerprint) rows such that each pair within the distance shares mask and key."""

    def deal(rows: DataFrame, masks: dict[int, list[int]]) -> DataFrame:
        options = F.create_map(*[
            x for used, found in masks.items()
            for x in (F.lit(_signed(used)), F.array(*[F.lit(_signed(m)) for m in found]))
        ])
        return (
            rows.select(F.explode(options[F.col("mask")]).alias("mask"), "fingerprint")
            .withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
        )

    masks = {0: _masks(0, distance + 1)}
    rows, done = deal(prints.select(F.lit(0).cast("long").alias("mask"), "fingerprint"), masks), []
    for _ in range(SPLITS - 1):
        crowded = rows.groupBy("mask", "key").count().filter(F.col("count") > limit).drop("count").checkpoint()
        if crowded.isEmpty():
            break
        done.append(rows.join(crowded, ["mask", "key"], "left_anti"))
        masks = {m: _masks(m, distance + 1) for found in masks.values() for m in found}
        rows = deal(rows.join(crowded, ["mask", "key"], "left_semi"), masks)
    for more in done:
        rows = rows.unionByName(more)
    return rows


def linked_prints(prints: DataFrame, distance: int = 3, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """(a, b) edges that connect every two distinct fingerprints within ``distance`` bits.

    Each bucket gives a star for each group it links, not all pairs of the group.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edges(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            bucket = np.r_[0, np.cumsum((keys[1:] != keys[:-1]).any(1))]
            order = np.lexsort((gray_rank(prints), bucket))
            prints, parent = prints[order], np.arange(len(order))
            for a, b in near_pairs(bucket[order], prints, distance):
                parent = link(parent, a, b)
            moved = np.flatnonzero(parent != np.arange(len(parent)))
            found = prints.view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(found[moved]), pa.array(found[parent[moved]])], ["a", "b"])

        keys, prints = np.empty((0, 2), np.int64), np.empty(0, np.uint64)
        for batch in batches:
            columns = [np.asarray(batch.column(c)) for c in ("mask", "key", "fingerprint")]
            keys = np.concatenate([keys, np.stack(columns[:2], 1)])
            prints = np.concatenate([prints, columns[2].view(np.uint64)])
            # All but the last bucket are whole.
            last = len(keys) - 1 - int((keys[::-1] != keys[-1]).any(1).argmax()) if (keys != keys[-1]).any() else -1
            if last >= 0:
                yield edges(keys[:last + 1], prints[:last + 1])
                keys, prints = keys[last + 1:], prints[last + 1:]
        if len(keys):
            yield edges(keys, prints)

    rows = _buckets(prints, distance, bucket_rows).repartition("mask", "key").sortWithinPartitions("mask", "key")
    return rows.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    ``component_id`` is the smallest doc_id that links of at most ``max_distance`` differing bits
    reach. Texts without words share fingerprint 0; rows that repeat a doc_id are each returned; rows
    without a doc_id take part, and a group of nothing else has no component_id.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(linked_prints(first.select("fingerprint"), max_distance), "a", "b")
    rooted = first.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    least = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = rooted.join(least, "component").select("fingerprint", "component_id")
    return prints.join(found, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one(docs: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """The documents without those that link to one of a smaller doc_id.

    Rows that repeat a doc_id are one document and stay or go together; rows without one stay.
    """
    found = near_duplicates(docs, shingle, max_distance)
    dropped = found.filter(F.col("component_id") < F.col("doc_id")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
