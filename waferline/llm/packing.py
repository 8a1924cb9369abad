"""Packing of token sequences by exact complements, then best fit.

How many pieces there are of each length is a table of at most ``capacity`` rows, whatever the size of the
corpus. The plan is made on it: for the longest length left, the gap it leaves is looked up among single
lengths, sums of two and sums of three, and a combination that fills the gap exactly is used as often as
its lengths last; where none does, the largest length that fits is taken, again and again. Each step uses
up a length or lowers it below the need of its pattern, so the plan stays small too. Pieces then find their
places by their rank among those of equal length.
"""

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferline.llm.batches import slices, stored, texts
from waferline.llm.tokens import tokenizer_path, word_ids

CAPACITY = 4096
#: Id that ends each document.
END = 1


def complement(left: np.ndarray, gap: int) -> list[int]:
    """One, two or three lengths that are left and fill ``gap`` exactly, or none."""
    if gap <= 0:
        return []
    if left[gap]:
        return [gap]

    def pair(total: int) -> list[int]:
        a = np.arange((total + 1) // 2, total)
        fits = (left[a] > 0) & (left[total - a] > (a == total - a))
        return [int(a[fits][-1]), total - int(a[fits][-1])] if fits.any() else []

    if found := pair(gap):
        return found
    for one in np.flatnonzero(left[:gap - 1])[::-1]:
        if 3 * one < gap:
            break
        left[one] -= 1
        found = pair(gap - int(one))
        left[one] += 1
        if found:
            return [int(one), *found]
    return []


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[list[int], int]]:
    """(lengths of a sequence, number of such sequences), longest lengths first."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    patterns = []
    for length in range(capacity, 0, -1):
        while left[length]:
            left[length] -= 1
            pattern = [length, *complement(left, capacity - length)]
            if len(pattern) == 1:
                used, gap = Counter(), capacity - length
                while gap > 0 and len(fits := np.flatnonzero(left[1:gap + 1])):
                    best = int(fits[-1]) + 1
                    used[best] += 1
                    left[best] -= 1
                    pattern.append(best)
                    gap -= best
                for one, n in used.items():
                    left[one] += n
            left[length] += 1
            times = int(min(left[one] // n for one, n in Counter(pattern).items()))
            for one in pattern:
                left[one] -= times
            patterns.append((pattern, times))
    return patterns


def places(patterns: list[tuple[list[int], int]]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length the first ranks of its slots, with the slot's first sequence and its offset."""
    slots: dict[int, list[tuple[int, int, int]]] = {}
    taken, sequence = Counter(), 0
    for pattern, times in patterns:
        offset = 0
        for length in pattern:
            slots.setdefault(length, []).append((taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return {length: tuple(np.array(x) for x in zip(*rows)) for length, rows in slots.items()}


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds sequence_id and offset to pieces that carry length, part and rank.

    ``part`` and ``rank`` number the pieces of equal length: rank counts within a part from 0. Pieces of
    length 0 have no place to take and get sequence_id -1.
    """
    counts = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    totals = {r.length: r.n for r in counts.filter("length > 0").groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = places(plan(totals, capacity))
    before = counts.withColumn("before", F.expr("sum(n) over (partition by length order by part) - n")).drop("n")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(batch.column("length"))
            rank = np.asarray(batch.column("rank")) + np.asarray(batch.column("before"))
            sequence, offset = np.full(len(rank), -1), np.zeros(len(rank), np.int64)
            order = np.argsort(lengths, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
                if len(rows) and lengths[rows[0]] > 0:
                    first, start, at = slots[int(lengths[rows[0]])]
                    slot = np.searchsorted(first, rank[rows], "right") - 1
                    sequence[rows], offset[rows] = start[slot] + rank[rows] - first[slot], at[slot]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sequence), pa.array(offset)], [*batch.schema.names, "sequence_id", "offset"]
            )

    ranked = pieces.join(before, ["part", "length"])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long").drop("part", "rank", "before")


def tokenized_pieces(docs: DataFrame, path: str | None = None, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of every document's tokens, with the end token behind
    them; longer documents are cut every ``capacity`` tokens. ``keep_ids`` adds the ids themselves."""
    path = tokenizer_path(path)
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "rank"]
    end = END.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, ranks = word_ids(path), TaskContext.get().partitionId(), Counter()
        for batch in slices(batches):
            rows, ids = [], []
            for doc, text in zip(batch.column("doc_id").to_pylist(), texts(batch)):
                packed = words.of(text) + end
                for piece, at in enumerate(range(0, len(packed), 4 * capacity)):
                    own = packed[at:at + 4 * capacity]
                    length = len(own) // 4
                    rows.append((doc, piece, at // 4, length, zlib.crc32(own), part, ranks[length]))
                    ranks[length] += 1
                    if keep_ids:
                        ids.append(np.frombuffer(own, np.int32))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays(
                columns + [pa.array(ids, pa.list_(pa.int32()))] * keep_ids, names + ["ids"] * keep_ids
            )

    schema = "doc_id long, piece long, start long, length long, ids_crc32 long, part long, rank long"
    return docs.select("doc_id", "text").mapInArrow(run, schema + ", ids array<int>" * keep_ids)


def pack_documents(docs: DataFrame, path: str | None = None, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Where each piece of each document goes: sequence_id and offset beside the piece's own columns.

    Null and empty texts are packed as the end token alone; repeated rows are packed one by one.
    """
    pieces = stored(tokenized_pieces(docs, path, capacity, keep_ids), "pieces")
    return pack(pieces, capacity).withColumn("piece", F.col("piece").cast("int"))


def sequences(packed: DataFrame) -> DataFrame:
    """sequence_id and ids of the packed sequences, from pieces that kept their ids."""
    rows = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"))
    return rows.select("sequence_id", F.flatten("pieces.ids").alias("ids"))
