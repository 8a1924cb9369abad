"""Runs of repeated words within a text, such as one sentence or phrase written many times over.

A run is a longest stretch of words in which each word equals the one a fixed number of words before, its
period, at least four periods long. The search keeps a match for every lag in use: each word looks up the
latest earlier place from which the text goes on alike, and so lengthens the match of that lag. A match
that ends after enough words is a run. Places are compared by the next 1, 2, 4, ... words, and a longer
comparison takes in only places that repeat in the shorter one, so ordinary text is done after a few
words, and a text that is one long repetition costs no more than its length times the number of doublings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waferline.llm.batches import free_name, portions, texts

#: Words that a run has at least, and how many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
_RUNS = T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")]))


def _earlier(places: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """For each place the distance to the latest earlier one with the same gram, 0 if there is none."""
    order = np.argsort(grams, kind="stable")
    lags = np.zeros(len(places), np.int64)
    same = grams[order][1:] == grams[order][:-1]
    lags[order[1:][same]] = np.diff(places[order])[same]
    return lags


def find_runs(words: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """Start, length and period of every run in a sequence of word numbers, by start, then period.

    ``least_periods`` is at least 4: then each run holds a place where its own lag is the shortest.
    """
    size, found = len(words), []
    places = np.arange(size)
    grams = np.unique(words, return_inverse=True)[1].astype(np.int64)
    span = 1
    while len(places):
        lags = _earlier(places, grams)
        # A match is a stretch of successive places with one lag; it ends where the lag changes.
        goes_on = (np.diff(places) == 1) & (np.diff(lags) == 0)
        first = np.flatnonzero(np.r_[True, ~goes_on])
        last = np.r_[first[1:], len(places)] - 1
        period = lags[first]
        length = places[last] - places[first] + span + period
        # Longer and shorter periods show with grams of their own size.
        run = (period > span // 2) & (period <= span) & (length >= np.maximum(least_words, least_periods * period))
        found.append(np.stack([places[first] - period, length, period], 1)[run])
        # A gram found once can't be the beginning of a longer one found twice.
        repeated = np.bincount(grams)[grams] > 1
        known = np.full(size + span, -1)
        known[places[repeated]] = grams[repeated]
        places = places[repeated]
        places = places[known[places + span] >= 0]
        if len(places):
            pairs = known[places] * (known.max() + 1) + known[places + span]
            grams = np.unique(pairs, return_inverse=True)[1]
        span *= 2
    runs = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeats(runs: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` words repeat the first period of a run."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:size]) > 0


def with_runs(docs: DataFrame, runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """The documents with their number of words, their runs, and their text with each run cut to one period.

    Adds ``n_words``; ``runs``, structs of start, length (both in words) and period, by start; and
    ``collapsed``, the words left, joined by single blanks. Words are separated by ASCII white space. Null and empty texts
    have no words and no runs, and an empty ``collapsed``. Other columns stay; those named like an added one are replaced.
    """
    added = {"n_words": T.LongType(), runs: _RUNS, collapsed: T.StringType()}
    kept = [c for c in docs.columns if c not in added]
    text = free_name(docs, "whole_text")
    schema = T.StructType([f for f in docs.schema.fields if f.name in kept])
    for name, kind in added.items():
        schema = schema.add(name, kind)
    arrow_runs = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, text):
            words = [t.split() for t in texts(batch, text)]
            sizes = np.array([len(w) for w in words])
            numbers = pd.factorize(np.array([w for some in words for w in some], object))[0]
            # Words of different documents get different numbers, so all can be searched at once.
            owner = np.repeat(np.arange(len(words)), sizes)
            starts = np.cumsum(sizes) - sizes
            found = find_runs(owner * (numbers.max(initial=0) + 1) + numbers)
            gone = repeats(found, len(numbers))
            doc = owner[found[:, 0]]
            found[:, 0] -= starts[doc]
            left = [
                b" ".join(w for w, out in zip(some, gone[at:at + len(some)]) if not out) if gone[at:at + len(some)].any() else b" ".join(some)
                for some, at in zip(words, starts)
            ]
            ends = np.r_[0, np.cumsum(np.bincount(doc, minlength=len(words)))]
            structs = pa.StructArray.from_arrays([pa.array(c) for c in found.T], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), structs).cast(arrow_runs)
            columns = [batch.column(c) for c in kept] + [pa.array(sizes, pa.int64()), lists, pa.array(left, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.select(*[F.col(f"`{c}`") for c in kept], F.col("text").alias(text)).mapInArrow(run, schema)


def summary(found: DataFrame, runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """doc_id, the number of runs, the run with most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first counts. Documents without a run have nulls for its four columns.
    """
    best = F.aggregate(
        runs, F.get(runs, F.lit(0)),
        lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a),
    )
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", F.size(runs).cast("long").alias("n_runs"), best.alias("best"), runs, collapsed).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2(collapsed, 256).alias("collapsed_sha256"),
    )
