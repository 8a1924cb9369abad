"""Removal of passages that repeat across documents, by content-defined chunks.

A text may be cut where a gear rolling hash is the least of a few successive words, so no stretch of text is
without a cut. The places depend on the text around them only, so a passage is cut alike in every document, and
an insertion shifts no later cut. From each place a chunk reaches to the first cut that leaves it enough words.
Chunks are compared by digest: the document of the smallest doc_id keeps a chunk, and every other one loses it.

Cuts rarely meet the ends of a passage. So the first and the last chunk of each repeated stretch are looked up in
the document that keeps them, and the stretch grows word by word for as long as both texts agree. Only what
is then a passage of enough words is cut out. A digest that two chunks share by chance finds no equal words around
it, and stays too short. Where texts hold a passage in several lengths, its ends are those that it has in the
document which keeps the outermost chunk.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferline.llm.batches import free_name, slices, stored, texts
from waferline.llm.gear import SPACE, sure_cut_points

#: Words that a repeated passage holds at least.
LEAST_WORDS = 50
#: Successive words of which one at least is cut at, and bytes that the hash of a place depends on.
CUT_WORDS, WINDOW = 10, 16
#: Words that a chunk holds at least. A passage loses up to eight words to the hash and ten to the first cut; ten
#: more may follow the last one, so a passage of 50 words always holds a chunk of 20.
CHUNK_WORDS = 20
#: Words compared on either side of a chunk: more than can lie between the ends of a passage and its chunks.
REACH = 32
_CUT = "text string, removed array<struct<start: long, end: long>>"
#: A digest with more than this part of all chunks is a common one. There are never more of them than its inverse.
COMMON = 1000
_AROUND = "digest long, parts long, before array<long>, after array<long>"


def _digest(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) - (1 << 63)


class Words:
    """A text's words by number."""

    def __init__(self, text: bytes):
        blank = SPACE[np.frombuffer(text, np.uint8)]
        self.text = text
        self.starts = np.flatnonzero(~blank & np.r_[True, blank[:-1]][:len(blank)])
        self.ends = np.flatnonzero(~blank & np.r_[blank[1:], True][:len(blank)]) + 1

    def digests(self, numbers: range) -> list[int]:
        return [_digest(self.text[self.starts[i]:self.ends[i]]) for i in numbers]

    def before(self, word: int) -> list[int]:
        """Digests of the words before one, the nearest first."""
        return self.digests(range(word - 1, max(word - REACH, 0) - 1, -1))

    def after(self, word: int) -> list[int]:
        """Digests of a word and those behind it."""
        return self.digests(range(word, min(word + REACH, len(self.starts))))

    def chunks(self) -> Iterator[tuple[int, int, int]]:
        """First word, word behind the last, and digest of each chunk; chunks overlap, and both ends only grow."""
        cuts = np.array([0, *sure_cut_points(self.text, CUT_WORDS, WINDOW)])
        words = np.searchsorted(self.starts, cuts)
        reached = np.searchsorted(words, words + CHUNK_WORDS)
        whole = reached < len(cuts)
        last = reached[whole]
        for first, end, start, stop in zip(words[whole].tolist(), words[last].tolist(), cuts[whole].tolist(), cuts[last].tolist()):
            yield first, end, _digest(self.text[start:stop].strip())


def _agreeing(own: list[int], others: list[list[int]]) -> int:
    """The most leading words that ``own`` has in common with one of the others."""
    return max((next((i for i, (a, b) in enumerate(zip(own, o)) if a != b), min(len(own), len(o))) for o in others), default=0)


def repeated_spans(
    text: bytes, elsewhere: set[int], around: dict[int, tuple[list[int], list[int]]], least_words: int = LEAST_WORDS
) -> list[tuple[int, int]]:
    """Byte spans of the passages whose chunks are in ``elsewhere`` or earlier in the text.

    ``around``: digests of the words before and behind a chunk in the document that keeps it.
    """
    words, first_place, stretches = Words(text), {}, []
    for start, end, digest in words.chunks():
        if digest in elsewhere or digest in first_place:
            if stretches and start <= stretches[-1][1]:
                stretches[-1][1], stretches[-1][3] = end, digest
            else:
                stretches.append([start, end, digest, digest])
        first_place.setdefault(digest, (start, end))
    grown = []
    for start, end, first, last in stretches:
        before = [around[first][0]] if first in around else []
        after = [around[last][1]] if last in around else []
        if first_place[first][0] < start:
            before.append(words.before(first_place[first][0]))
        if first_place[last][1] < end:
            after.append(words.after(first_place[last][1]))
        start, end = start - _agreeing(words.before(start), before), end + _agreeing(words.after(end), after)
        if grown and start <= grown[-1][1]:
            grown[-1][1] = max(end, grown[-1][1])
        else:
            grown.append([start, end])
    edges = [0, *words.starts[1:].tolist(), len(text)]
    return [(edges[start], edges[end]) for start, end in grown if end - start >= least_words]


def _without(text: str | None, elsewhere, around, least_words: int) -> tuple[str | None, list[dict]]:
    data = (text or "").encode()
    known = {} if around is None else {a["digest"]: (list(a["before"]), list(a["after"])) for a in around}
    spans = repeated_spans(data, set() if elsewhere is None else set(elsewhere), known, least_words)
    if not spans:
        return text, []
    kept, removed, at, place = [], [], 0, 0
    for start, end in spans:
        kept.append(data[at:start])
        place += len(data[at:start].decode())
        size = len(data[start:end].decode())
        removed.append({"start": place, "end": place + size})
        at, place = end, place + size
    return b"".join([*kept, data[at:]]).decode(), removed


def _repeated(docs: DataFrame) -> DataFrame:
    """Chunks of each document that one of a smaller doc_id holds too: doc_id, their digests, and as ``edges``
    the digest and keeping document of those at either end of a stretch of such chunks.

    A passage may be in a third of all documents: common digests are joined without a shuffle here, and
    ``parts`` says into how many parts to deal a digest's rows further on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, places, digests = [], [], []
            for doc, text in zip(batch.column("doc_id").to_pylist(), texts(batch)):
                found = [digest for _, _, digest in Words(text).chunks()]
                ids += [doc] * len(found)
                places += range(len(found))
                digests += found
            columns = [pa.array(ids, pa.int64()), pa.array(places, pa.int32()), pa.array(digests, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "place", "digest"])

    known = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", "text")
    rows = stored(known.mapInArrow(run, "doc_id long, place int, digest long"), "chunks")
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.count("*").alias("n"))
    parts = F.floor(F.col("n") * COMMON / max(1, rows.count())) + 1
    shared = stored(first.filter("first_id < last_id").select("digest", "first_id", parts.alias("parts")), "shared_chunks")
    common = F.broadcast(shared.filter("parts > 1"))
    rare = rows.join(common, "digest", "left_anti").join(shared.filter("parts = 1"), "digest")
    later = rare.unionByName(rows.join(common, "digest")).filter("doc_id > first_id")
    found = later.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "digest", "first_id", "parts"))).alias("found")
    )
    inner = "get(found, i - 1).place <=> c.place - 1 and get(found, i + 1).place <=> c.place + 1"
    return stored(found.select(
        "doc_id",
        F.expr("array_distinct(found.digest)").alias("digests"),
        F.expr(f"transform(filter(found, (c, i) -> not ({inner})), c -> struct(c.digest, c.first_id, c.parts))").alias("edges"),
    ), "repeats")


def _surroundings(docs: DataFrame, edges: DataFrame) -> DataFrame:
    """The words around each chunk of ``edges`` (digest, first_id, parts) in the document that keeps it, once for
    each part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            asked, rows = batch.column("asked"), []
            for text, wanted in zip(texts(batch.filter(asked.is_valid())), asked.drop_null().to_pylist()):
                words, wanted = Words(text), {a["digest"]: a["parts"] for a in wanted}
                for start, end, digest in words.chunks():
                    if digest in wanted:
                        rows.append((digest, wanted.pop(digest), words.before(start), words.after(end)))
            columns = zip(*rows) if rows else ([], [], [], [])
            types = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["digest", "parts", "before", "after"])

    asked = edges.groupBy(F.col("first_id").alias("doc_id")).agg(F.collect_set(F.struct("digest", "parts")).alias("asked"))
    # An outer join, as the last step has, lets both share one shuffle of the texts.
    found = docs.select("doc_id", "text").join(asked, "doc_id", "left").select("text", "asked").mapInArrow(run, _AROUND)
    # Rows that repeat a doc_id answer more than once.
    single = found.groupBy("digest", "parts").agg(F.min(F.struct("before", "after")).alias("words"))
    return single.select("digest", "words.*", F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"))


def without_repeats(docs: DataFrame, least_words: int = LEAST_WORDS, removed: str = "removed") -> DataFrame:
    """The documents with repeated passages cut out of ``text``, and their spans in column ``removed``.

    A passage has ``least_words`` (50 at least, so that it is sure to be found) or more words. Spans are in
    characters of the original text. A passage that repeats within one text goes from its
    second place on. Texts without repeats, null and empty ones among them, stay as they are, and all other
    columns too; a document whose whole text repeats is left with an empty text. Rows without a doc_id are
    compared with themselves only; rows that repeat a doc_id count as one document and keep their text.
    """

    @F.pandas_udf(_CUT)
    def cut(text: pd.Series, digests: pd.Series, around: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_without(*row, least_words) for row in zip(text, digests, around)], columns=["text", "removed"])

    repeats = _repeated(docs)
    edges = repeats.select("doc_id", F.inline("edges"))
    dealt = edges.withColumn("part", F.expr("pmod(xxhash64(doc_id), parts)"))
    around = dealt.join(_surroundings(docs, edges), ["digest", "part"]).groupBy("doc_id").agg(
        F.collect_list(F.struct("digest", "before", "after")).alias("around")
    )
    digests, words, result = (free_name(docs, c) for c in ("digests", "around", "result"))
    found = repeats.join(around, "doc_id", "left").select("doc_id", F.col("digests").alias(digests), F.col("around").alias(words))
    joined = docs.join(found, "doc_id", "left").withColumn(result, cut("text", digests, words))
    others = [F.col(f"{result}.text").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != removed]
    return joined.select(*others, F.col(f"{result}.removed").alias(removed))
