"""Personal data in texts: strict formats, and looser candidates judged by boosted trees.

E-mail addresses, IP addresses, payment cards and phone numbers of strict format are always found. Loose
generators propose further spans, which may overlap. Gradient-boosted trees, fitted on candidates of a
sample of the documents, judge them by their format and context. Positive examples are strict matches, phone and card
numbers among them written anew in a looser format, and looser spans with evidence of their own: IBANs by their check
digits, and numbers that a cue word announces.
Spans with a mere hint are not learned from, only judged. The score from which a candidate is taken is set
on looser candidates of documents held out from training.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferline.llm import spans
from waferline.llm.batches import slices, stored

KINDS = ("email", "ip", "card", "phone")
#: Documents that candidates for training are taken from (about; picked by a hash).
SAMPLE = 20_000
#: Share of right ones among the looser held-out candidates from the chosen score on.
PRECISION = 0.98

_LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
#: Loose generators: anything like an address, a number in groups, a code of capitals and digits.
_LOOSE = (
    re.compile(r"(?<!\S)\S{1,64}@\S{1,255}"),
    re.compile(r"[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){6,30}"),
    re.compile(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b"),
)
#: Words that announce personal data.
_CUES = re.compile(r"(?i)\b(?:tel|phone|call|fax|mobile|mail|contact|card|iban|account|address|ip|ssn)\b")
#: A cue word directly before a number.
_ANNOUNCED = re.compile(
    r"(?i)\b(?:tel|phone|call|fax|mobile|contact|account|ssn)(?:\x20(?:no|number|me|us|at|on|is))*[\x20.:#=]*\Z"
)


def luhn(digits: str) -> bool:
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def iban(code: str) -> bool:
    """Whether a code of capitals and digits has the length and the check digits of an IBAN."""
    code = code.replace(" ", "")
    if not re.fullmatch("[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", code):
        return False
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def strict_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all matches of strict format, by start and then in the order of KINDS."""
    found, free = [], 0
    if "@" in text:
        for m in _DOMAIN.finditer(text):
            # The local part reaches back to the first character it can't hold, or to the last match.
            before = text[free:m.start()]
            size = len(before) - len(before.rstrip(_LOCAL))
            if size:
                found.append((m.start() - size, m.end(), "email"))
                free = m.end()
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
                found.append((m.start(), m.end(), "ip"))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), m.end(), "card"))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                    found.append((m.start(), m.end(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def candidates(text: str) -> list[tuple[int, int]]:
    """Spans that may be personal data."""
    use = [_LOOSE[0]] * ("@" in text) + list(_LOOSE[1:]) * bool(_DIGIT.search(text))
    return sorted({m.span() for rx in use for m in rx.finditer(text)})


def evidence(text: str, start: int, end: int) -> bool | None:
    """Whether a span of loose format is personal data; None if there is a hint but no proof."""
    span, before = text[start:end], text[max(0, start - 40):start]
    if before[-1:].isalnum() or text[end:end + 1].isalnum():
        return False
    if iban(span):
        return True
    if not _CUES.search(before):
        return False
    number = not re.search("[^0-9+()./ -]", span) and 7 <= len(_DIGIT.findall(span)) <= 15
    return True if number and _ANNOUNCED.search(before) else None


def loosened(text: str, strict: list[tuple[int, int, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text with its strict phone and card numbers written in other groups and without a plus sign, and their spans."""
    parts, places, size, at = [], [], 0, 0
    for start, end, kind in strict:
        if kind in ("phone", "card") and start >= at:
            digits = "".join(_DIGIT.findall(text[start:end]))
            # Cards may have blanks and hyphens in their strict format, too.
            mark = ("./" if kind == "card" else " .-/")[int(digits[-4:]) % (2 if kind == "card" else 4)]
            number = mark.join(re.findall(".{1,4}" if int(digits) % 3 else ".{1,3}", digits))
            size += start - at
            parts += [text[at:start], number]
            places.append((size, size + len(number)))
            size, at = size + len(number), end
    return "".join([*parts, text[at:]]), places


def traits(text: str, start: int, end: int) -> list[float]:
    """Format and context of a span as numbers."""
    span, before, after = text[start:end], text[max(0, start - 40):start], text[end:end + 1]
    digits = [len(d) for d in re.findall("[0-9]+", span)]
    return [float(x) for x in (
        len(span), sum(digits), len(digits), max(digits, default=0), min(digits, default=0),
        sum(map(str.isupper, span)), sum(map(str.islower, span)), span.count("."), span.count(" "), span.count("-"),
        span.count("("), span.count("/"), span.count("@"), span.startswith("+"), span.count(".", span.find("@") + 1),
        luhn("".join(re.findall("[0-9]", span))), iban(span), bool(_CUES.search(before)), before[-1:].isalnum(),
        before[-1:] in ("", "\n"), after.isalnum(), after in ("", "\n"),
    )]


class Judge(NamedTuple):
    """Boosted trees, each a leaf value or (trait, bound, tree up to it, tree above it)."""

    trees: list
    weights: list[float]
    least: float

    def score(self, row: list[float]) -> float:
        total = 0.0
        for tree, weight in zip(self.trees, self.weights):
            while isinstance(tree, tuple):
                tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
            total += weight * tree
        return float(1 / (1 + np.exp(-2 * np.clip(total, -15, 15))))


NOTHING = Judge([], [], 1.0)


def _tree(node):
    """A tree of a fitted Spark model as nested tuples."""
    if node.subtreeDepth() == 0:
        return node.prediction()
    split = node.split()
    return split.featureIndex(), split.threshold(), _tree(node.leftChild()), _tree(node.rightChild())


def train(docs: DataFrame, sample: int = SAMPLE) -> Judge:
    """Fit the trees on the candidates of about ``sample`` documents; every third document is held out
    to set the score. Without looser positive candidates in both parts (strict phone and card numbers give some), or without negative
    ones, nothing beyond the strict formats is found."""

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text, held_out in zip(batch.column("text").to_pylist(), batch.column("held_out").to_pylist()):
                found = strict_spans(text)
                strict = {s[:2] for s in found}
                other, places = loosened(text, found)
                # A number that meets a strict format again, or runs into its neighbours, is no example.
                usable = set(places).intersection(candidates(other)) - {s[:2] for s in strict_spans(other)} if places else ()
                rows += [(1.0, True, held_out, traits(other, *s)) for s in sorted(usable)]
                for s in candidates(text):
                    label = s in strict or evidence(text, *s)
                    if label is not None:
                        rows.append((float(label), s not in strict, held_out, traits(text, *s)))
            columns = zip(*rows) if rows else ((), (), (), ())
            kinds = (pa.float64(), pa.bool_(), pa.bool_(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns, kinds)], ["label", "loose", "held_out", "traits"])

    share = min(1.0, sample / max(1, docs.count()))
    picked = docs.filter(F.col("text").isNotNull()).filter(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < int(share * 1_000_000)
    )
    picked = picked.select("text", (F.pmod(F.xxhash64("text"), F.lit(3)) == 0).alias("held_out"))
    rows = stored(picked.mapInArrow(examples, "label double, loose boolean, held_out boolean, traits array<double>"), "candidates")
    kinds = {tuple(r) for r in rows.select("label", "loose", "held_out").distinct().collect()}
    if not kinds >= {(1.0, True, False), (1.0, True, True)} or not any(k[0] == 0 and not k[2] for k in kinds):
        return NOTHING
    learner = GBTClassifier(featuresCol="features", labelCol="label", maxIter=10, maxDepth=3, stepSize=0.3, seed=7)
    model = learner.fit(rows.filter("not held_out").select("label", array_to_vector("traits").alias("features")).coalesce(4))
    judge = Judge([_tree(t._call_java("rootNode")) for t in model.trees], list(model.treeWeights), 1.0)
    held = rows.filter("held_out and loose").select("label", "traits").toPandas()
    scores = np.array([judge.score(list(t)) for t in held.traits])
    order = np.argsort(-scores, kind="stable")
    scores, right = scores[order], np.cumsum(held.label.to_numpy()[order])
    # Equal scores are accepted together, so only the last of them can be the least.
    last = np.flatnonzero(np.r_[scores[1:] != scores[:-1], True])
    good = last[right[last] / (last + 1) >= PRECISION]
    return judge._replace(least=float(scores[good[-1]])) if len(good) else NOTHING


def find(text: str, judge: Judge = NOTHING) -> list[tuple[int, int, str]]:
    """Strict spans, and the best of the other candidates that the trees accept, as kind ``other``."""
    found = strict_spans(text)
    if judge.trees:
        taken = [s[:2] for s in found]
        scored = ((judge.score(traits(text, *s)), s) for s in candidates(text))
        for _, (a, b) in sorted((x for x in scored if x[0] >= judge.least), key=lambda x: (-x[0], x[1])):
            if all(b <= c or d <= a for c, d in taken):
                taken.append((a, b))
                found.append((a, b, "other"))
    return sorted(found, key=lambda s: (s[0], (*KINDS, "other").index(s[2])))


def scan(docs: DataFrame, judge: Judge = NOTHING) -> DataFrame:
    """doc_id and the spans of personal data (kind, start, end in characters) of every whole text.

    Matches of one strict format don't overlap each other, those of different ones may. Null and empty texts
    have none; repeated rows are each scanned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in slices(batches):
            found = [[{"kind": k, "start": a, "end": b} for a, b, k in find(t or "", judge)] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(found, kind)], ["doc_id", "found"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, found array<struct<kind: string, start: long, end: long>>")


def summary(scanned: DataFrame) -> DataFrame:
    """Counts and digest of the strict spans, and all spans as text."""
    return spans.summary(scanned, KINDS, "found")
