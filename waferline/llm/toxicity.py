"""Toxicity scores by a logistic model that is regularised with counterfactuals.

Features are words and word beginnings that occur more often in toxic texts than chance allows, and all identity
terms. Each labelled text is paired with a copy in which identity terms are swapped for others of their group (a text
without one gets a neutral mention added), and training penalises a change of score within the pair. So a
group that toxic texts mention often doesn't make a neutral mention of it toxic.
"""

import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferline.llm.batches import slices, stored

#: Labelled texts that the model is fitted on (about; picked by a hash), and features it may use.
SAMPLE, FEATURES = 12_000, 5_000
#: Texts that a feature must occur in, and standard deviations above chance in toxic ones.
LEAST_TEXTS, LEAST_EXCESS = 3, 4.5
#: Beginnings of words that count as features, in letters.
STEMS = (4, 5, 6)
COUNTERFACTUAL_WEIGHT = 1.0
#: Terms that may stand for each other in a sentence, by group.
IDENTITY_TERMS = (
    ("women", "men"), ("muslims", "christians", "jews", "hindus"), ("gay", "straight"), ("black", "white"),
    ("immigrants", "locals"), ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("frauen", "männer"),
    ("muslime", "christen", "juden"), ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)
_WORD = re.compile(r"[^\W\d_]+")


def features(word: str) -> list[str]:
    """The word itself, and its beginnings marked with a star."""
    return [word, *(f"{word[:n]}*" for n in STEMS if len(word) > n)]


def swapped(words: set[str], groups: Sequence[Sequence[str]] = IDENTITY_TERMS) -> set[str]:
    """The words with identity terms exchanged for the next of their group, or with one added."""
    turn = {a: b for g in groups for a, b in zip(g, (*g[1:], g[0]))}
    if words & turn.keys():
        return {turn.get(w, w) for w in words}
    return words | {list(turn)[zlib.crc32(" ".join(sorted(words)).encode()) % len(turn)]} if turn else words


class Model(NamedTuple):
    weights: dict[str, float]
    bias: float

    def scorer(self):
        """A function from text to a score between 0 and 1; it remembers words it has met."""
        known: dict[str, tuple[str, ...]] = {}

        def score(text: str) -> float:
            hits = set()
            for word in set(_WORD.findall(text.lower())):
                found = known.get(word)
                if found is None:
                    if len(known) >= 300_000:
                        known.clear()
                    found = known[word] = tuple(f for f in features(word) if f in self.weights)
                if found:
                    hits.update(found)
            return float(1 / (1 + np.exp(-np.clip(self.bias + sum(self.weights[h] for h in sorted(hits)), -30, 30))))

        return score


def fit(rows: list[list[int]], others: list[list[int]], labels: np.ndarray, width: int, pull: float) -> tuple[np.ndarray, float]:
    """Weights and bias by gradient descent (Adam) on the log loss plus ``pull`` times the squared change
    of score between each row and its counterfactual."""
    flat = [np.fromiter((i for r in x for i in r), np.int64) for x in (rows, others)]
    row = [np.repeat(np.arange(len(x)), [len(r) for r in x]) for x in (rows, others)]
    w, n = np.zeros(width + 1), len(rows)
    w[-1] = np.log((labels.sum() + 0.5) / (n - labels.sum() + 0.5))
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, 601):
        a, b = (np.bincount(r, w[f], n) for r, f in zip(row, flat))
        error, change = 1 / (1 + np.exp(-np.clip(a + w[-1], -30, 30))) - labels, 2 * pull * (a - b)
        slope = np.bincount(flat[0], (error + change)[row[0]], width + 1) - np.bincount(flat[1], change[row[1]], width + 1)
        slope[-1] = error.sum()
        slope = slope / n + 1e-4 * w * (np.arange(width + 1) < width) / max(1, n / 1000)
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        w -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def train(labelled: DataFrame, sample: int = SAMPLE, pull: float = COUNTERFACTUAL_WEIGHT,
          groups: Sequence[Sequence[str]] = IDENTITY_TERMS) -> Model:
    """A model from rows of text and label (0 or 1); about ``sample`` of them are used.

    Equal texts count once. Rows without a label or text are left out. Without both labels the model
    scores every text with the labels' share of ones, or 0 if there are no rows.
    """
    rows = labelled.select("text", F.col("label").cast("int").alias("label")).dropna().dropDuplicates(["text"])
    rows = stored(rows, "labelled")
    share = min(1.0, sample / max(1, rows.count()))
    rows = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                words = set(_WORD.findall(text.lower()))
                found[label].update({f for w in words for f in features(w)})
        names = list(found[0] | found[1])
        for at in range(0, len(names), 50_000):
            some = names[at:at + 50_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(some, pa.string()), *(pa.array([c[f] for f in some], pa.int64()) for c in found)], ["feature", "clean", "toxic"]
            )

    n, ones = rows.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if ones in (0, n):
        return Model({}, 30.0 if n and ones else -30.0)
    rate = ones / n
    total = F.col("clean") + F.col("toxic")
    counts = rows.mapInArrow(count, "feature string, clean long, toxic long").groupBy("feature").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    excess = (F.col("toxic") - rate * total) / F.sqrt(total * rate * (1 - rate))
    chosen = (
        counts.filter((total >= LEAST_TEXTS) & (excess >= LEAST_EXCESS))
        .orderBy(excess.desc(), "feature").limit(FEATURES).select("feature").collect()
    )
    # Identity terms always have a weight: it is theirs that the pairs keep from growing.
    terms = [term for group in groups for term in group]
    index = {f: i for i, f in enumerate(dict.fromkeys([*terms, *(r.feature for r in chosen)]))}

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def hits(words: set[str]) -> list[int]:
            return sorted({index[f] for w in words for f in features(w) if f in index})

        for batch in batches:
            words = [set(_WORD.findall(t.lower())) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("label"), pa.array([hits(w) for w in words], pa.list_(pa.int32())),
                pa.array([hits(swapped(w, groups)) for w in words], pa.list_(pa.int32())),
            ], ["label", "hits", "swapped"])

    found = rows.mapInArrow(rows_of, "label int, hits array<int>, swapped array<int>").toArrow()
    weights, bias = fit(
        found.column("hits").to_pylist(), found.column("swapped").to_pylist(),
        found.column("label").to_numpy().astype(float), len(index), pull,
    )
    return Model(dict(zip(index, weights.tolist())), bias)


def labelled_sample(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """(text, label) of about ``sample`` labelled documents, picked by a hash of their doc_id.

    Only documents whose crc32 of the doc_id as text leaves 0 or 2 on division by 3 are taken; the
    others stay unseen, to measure the model on.
    """
    known = labels.filter(F.col("toxic").isNotNull() & (fold() != 1)).select("doc_id", F.col("toxic").alias("label"))
    share = min(1.0, sample / max(1, known.count()))
    picked = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")


def fold():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3


def score(docs: DataFrame, model: Model, threshold: float = 0.7) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from ``threshold`` on) of every whole text.

    Null and empty texts are scored by the model's bias alone; repeated rows are each scored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score_of = model.scorer()
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.int64()),
                pa.array([score_of(t or "") for t in batch.column("text").to_pylist()], pa.float64()),
            ], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
    return scored.select(
        "doc_id", F.coalesce(fold() == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def keep_clean(docs: DataFrame, model: Model, threshold: float = 0.7) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns, in a single pass."""

    @F.pandas_udf("double")
    def score_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        one = model.scorer()
        for texts in batches:
            yield texts.fillna("").map(one).astype("float64")

    return docs.filter(score_of("text") < threshold)
