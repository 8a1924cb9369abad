"""Quality rules: a table of thresholds compiled into one Spark projection.

Each rule bounds one measure of a text: its length, or the ratio of symbols, stop words, shouted
words or repeated lines. The rules are column expressions, so the whole verdict is evaluated inside
the scan without user functions and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is was that for with as it on by at from this "
    "le la les de des et un une en est que qui dans pour pas sur au avec "
    "der die das und den von zu mit sich auf für ist im nicht ein als auch "
    "el los las del y a se por con para su una lo"
).split()


class Rule(NamedTuple):
    """A text passes if the measure lies between the bounds, both included; None: no bound."""

    name: str
    measure: str
    lowest: float | None = None
    highest: float | None = None


RULES = (
    Rule("length", "n_words", 20, 500_000),
    Rule("word_length", "word_chars / n_words", 2, 15),
    Rule("symbols", "n_symbols / n_words", None, 0.3),
    Rule("stop_words", "n_stop_words / n_words", 0.05, None),
    Rule("shouting", "n_marks / n_words", None, 0.5),
    Rule("repeated_lines", "n_dup_lines / n_lines", None, 0.5),
)


def _without(chars: str) -> Column:
    return F.length("_text") - F.length(F.translate("_text", chars, ""))


def _repeat_words() -> Column:
    """Words inside 8-word windows that occur at least twice in the text.

    Most texts repeat no window, which the count of distinct hashes shows. In the others each
    window's hash is packed with its position into one number; sorted, equal windows are neighbours. Rounding the hash to make room for the position may pair different windows, so the
    few positions found are compared again by their whole hashes.
    """
    near = F.expr("""
        transform(filter(transform(_packed, (x, i) -> if(
            x div {n} = get(_packed, i - 1) div {n} or x div {n} = get(_packed, i + 1) div {n},
            x % {n}, -1L)), x -> x >= 0), x -> struct(_hashes[cast(x as int)] as h, x as at))
    """.format(n="cast(size(_hashes) as bigint)"))
    return F.sort_array(near)


def measures(docs: DataFrame) -> DataFrame:
    """doc_id and the counts that the rules use, over the whole text (null: no words)."""
    base = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"))
    words = base.withColumn("_words", F.expr(r"filter(split(_text, '[ \\t-\\r]+'), w -> w <> '')"))
    stop = [s for w in STOP_WORDS for s in dict.fromkeys((w, w.capitalize(), w.upper()))]
    counted = words.select(
        "doc_id",
        F.size("_words").cast("long").alias("n_words"),
        (F.length("_text") - _without(BLANKS)).cast("long").alias("word_chars"),
        _without(SYMBOLS).cast("long").alias("n_symbols"),
        _without("!").cast("long").alias("n_marks"),
        F.size(F.filter("_words", lambda w: w.isin(stop))).cast("long").alias("n_stop_words"),
        F.filter(F.split("_text", "\n", -1), lambda x: F.translate(x, BLANKS, "") != "").alias("_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_word_hashes"),
    )
    hashed = counted.withColumn("_hashes", F.expr(f"""
        if(n_words > {WINDOW}, transform(sequence(1, cast(n_words as int) - {WINDOW - 1}),
            i -> shiftrightunsigned(xxhash64(slice(_word_hashes, i, {WINDOW})), 2)), array())
    """)).drop("_word_hashes")
    packed = hashed.withColumn("_packed", F.expr("""
        if(size(array_distinct(_hashes)) < size(_hashes),
            sort_array(transform(_hashes, (h, i) -> h - h % size(_hashes) + i)), array())
    """))
    repeated = packed.withColumn("_near", _repeat_words()).drop("_packed", "_hashes")
    places = repeated.withColumn("_at", F.expr("""
        sort_array(transform(filter(_near, (x, i) -> x.h = get(_near, i - 1).h or x.h = get(_near, i + 1).h), x -> x.at))
    """)).drop("_near")
    covered = F.expr(f"""
        aggregate(transform(_at, (x, i) -> least({WINDOW}L, coalesce(get(_at, i + 1) - x, {WINDOW}L))), 0L, (s, x) -> s + x)
    """)
    return places.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_marks", "n_stop_words",
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
    )


def verdict(rules: Sequence[Rule] = RULES) -> tuple[Column, Column]:
    """One expression for "passes every rule" and one for the names of the rules that fail."""
    broken = []
    for rule in rules:
        value = F.expr(rule.measure.replace("/ n_words", "/ greatest(n_words, 1)").replace("/ n_lines", "/ greatest(n_lines, 1)"))
        bad = [value < rule.lowest] if rule.lowest is not None else []
        bad += [value > rule.highest] if rule.highest is not None else []
        broken.append((rule.name, reduce(Column.__or__, bad, F.lit(False))))
    passes = ~reduce(Column.__or__, (b for _, b in broken), F.lit(False))
    names = F.array_compact(F.array(*[F.when(b, F.lit(name)) for name, b in broken]))
    return passes, names


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Counts, verdict and broken rules of every document (columns doc_id and text are read).

    ``base_failed``: fewer than 20 words, or over 30 % of the words lie in repeated windows. Null
    and empty texts have no words and fail. Repeated rows are judged one by one.
    """
    passes, names = verdict(rules)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measures(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & passes).alias("kept"), names.alias("broken_rules"),
    )
