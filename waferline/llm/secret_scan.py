"""Secrets in texts, found through a trigram inverted index.

Each rule is a regular expression. From it follows which trigrams any match must hold, as a Boolean query.
The index lists the documents in which a queried trigram occurs; intersecting its postings leaves the
candidates of each rule, and only their texts are matched. A rule without mandatory trigrams, such as a run
of hexadecimal digits, is matched against every text. Everything runs as Spark expressions.
"""

import re
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waferline.llm import spans
from waferline.llm.batches import free_name


class Rule(NamedTuple):
    """``least``: characters that ``group`` of a match needs; shorter matches are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
    Rule("access", "AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", "[0-9a-f]+", 0, 16),
)
MORE_RULES = (
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("github_token", "github_pat_[A-Za-z0-9_]{22,}"),
    Rule("slack_token", "xox[abpr]-[A-Za-z0-9-]{10,}"),
)
RULES = BASE_RULES + MORE_RULES

#: A Boolean trigram query: alternatives, one of which must have all of its trigrams. One that is empty
#: holds for every text.
Query = frozenset[frozenset[str]]


#: A part of a pattern (opened group, escape, class or single character), and how often it may repeat.
_PART = re.compile(r"(\(\?i?:|\\x[0-9A-Fa-f]{2}|\\.|\[\^?\]?(?:\\.|[^]\\])*\]|.)((?:[?*+]|\{[0-9,]+\})?[?+]?)", re.DOTALL)


def _literal(part: str) -> str | None:
    """The character that a part of a pattern stands for, if it is only one."""
    if part.startswith("\\x"):
        return chr(int(part[2:], 16))
    if part.startswith("\\"):
        return None if part[1].isalnum() else part[1]
    return None if len(part) > 1 or part in ".^$" else part


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that a match of ``pattern`` must hold.

    Patterns may use literals, escapes, classes, repetitions, branches and groups, but no look-around.
    """
    # For each open group its finished branches and the one being read: for each way through, its stretches of literal text.
    open_groups = [([], [[""]])]
    for part, repeat in _PART.findall(pattern):
        done, ways = open_groups[-1]
        if part[0] == "(":
            if repeat:
                raise ValueError(f"unsupported group in {pattern}")
            open_groups.append(([], [[""]]))
            continue
        if part == "|":
            open_groups[-1] = (done + ways, [[""]])
            continue
        if part == ")":
            more = done + ways
            open_groups.pop()
            done, ways = open_groups[-1]
        else:
            literal = _literal(part)
            more = [["", ""]] if literal is None else [[literal.lower()]]
        if repeat:  # nothing is certain, and the stretch ends here
            more = [["", ""]]
        open_groups[-1] = (done, [[*way[:-1], way[-1] + new[0], *new[1:]] for way in ways for new in more])
    (done, ways), = open_groups
    found = frozenset(frozenset(s[i:i + 3] for s in way for i in range(len(s) - 2)) for way in done + ways)
    return frozenset([frozenset()]) if frozenset() in found else found


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, kinds): the rules whose trigram query a document's postings satisfy."""
    queries = {r.kind: q for r in rules if frozenset() not in (q := trigram_query(r.pattern))}
    trigrams = sorted({t for q in queries.values() for way in q for t in way})
    lower = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", F.lower("text").alias("t"))
    held = F.array_compact(F.array(*[F.when(F.contains("t", F.lit(t)), F.lit(t)) for t in trigrams]))
    postings = lower.select("doc_id", F.explode(held).alias("trigram"))
    by_doc = postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))

    def holds(query: Query) -> Column:
        ways = [F.size(F.array_except(F.array(*map(F.lit, sorted(way))), "held")) == 0 for way in query]
        return reduce(Column.__or__, ways)

    kinds = F.array_compact(F.array(*[F.when(holds(q), F.lit(kind)) for kind, q in queries.items()]))
    return by_doc.select("doc_id", kinds.alias("kinds")).filter(F.size("kinds") > 0)


_NO_SPANS = "array<struct<start: int, order: int, end: int, kind: string>>"


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """start, order, end and kind of each match long enough, in characters. What lies between the matches
    comes from splitting at the same pattern; adding up both gives the positions."""
    whole, part = (F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(g)) for g in (0, rule.group))
    gaps = F.split(text, rule.pattern, -1)
    steps = F.arrays_zip(F.transform(gaps, F.length).alias("gap"), F.transform(whole, F.length).alias("size"),
                         F.transform(part, F.length).alias("part"))
    return F.aggregate(
        F.filter(steps, lambda s: s["size"].isNotNull()),
        F.struct(F.lit(0).alias("at"), F.array().cast(_NO_SPANS).alias("found")),
        lambda s, m: F.struct(
            (s["at"] + m["gap"] + m["size"]).alias("at"),
            F.when(m["part"] >= rule.least, F.concat(s["found"], F.array(F.struct(
                (s["at"] + m["gap"]).alias("start"), F.lit(order).alias("order"),
                (s["at"] + m["gap"] + m["size"]).alias("end"), F.lit(rule.kind).alias("kind"),
            )))).otherwise(s["found"]).alias("found"),
        ),
    )["found"]


def _needed(rule: Rule) -> str:
    """A pattern that every text with a long enough match of the rule holds."""
    one_class = re.fullmatch(r"(\[[^]]+\])\+", rule.pattern)
    return f"{one_class[1]}{{{rule.least},}}" if one_class else rule.pattern


def scan(docs: DataFrame, rules: tuple[Rule, ...] = RULES, column: str = "secrets") -> DataFrame:
    """The documents with the spans of all secrets in ``column``: kind, start and end, by start.

    Positions count characters of the whole text, ends excluded; matches of one rule don't overlap. Null
    and empty texts have no spans. Rows that repeat a doc_id share their candidates and are matched each by
    its own text; rows without a doc_id are matched against every rule.
    """
    always = [r.kind for r in rules if frozenset() in trigram_query(r.pattern)]
    kinds = free_name(docs, "kinds")
    found = docs.join(candidates(docs, rules).withColumnRenamed("kinds", kinds), "doc_id", "left")
    text, matched = F.coalesce(F.col("text"), F.lit("")), []
    for order, rule in enumerate(rules):
        # Nearly all texts have no match, which one search tells.
        due = F.rlike(text, F.lit(_needed(rule)))
        if rule.kind not in always:
            due = (F.col("doc_id").isNull() | F.coalesce(F.array_contains(kinds, rule.kind), F.lit(False))) & due
        matched.append(F.when(due, _spans(text, rule, order)).otherwise(F.array().cast(_NO_SPANS)))
    return found.select(
        *[F.col(f"`{c}`") for c in docs.columns if c != column], F.sort_array(F.concat(*matched)).alias(column)
    )


def summary(scanned: DataFrame, column: str = "secrets") -> DataFrame:
    """Counts and digest of the base rules' spans, and all spans as text."""
    return spans.summary(scanned, [r.kind for r in BASE_RULES], column)


def redact(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mask: str = "[SECRET]") -> DataFrame:
    """The documents with each secret in ``text`` replaced by ``mask``; overlapping ones count as one."""
    column = free_name(docs, "secrets")
    text = F.col("text")
    built = F.aggregate(
        column, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda s, m: F.struct(
            F.greatest(s["at"], m["end"]).alias("at"),
            F.when((m["start"] < s["at"]), s["out"])
            .otherwise(F.concat(s["out"], F.substring(text, s["at"] + 1, m["start"] - s["at"]), F.lit(mask))).alias("out"),
        ),
        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))),
    )
    return scan(docs, rules, column).withColumn("text", F.when(F.size(column) > 0, built).otherwise(text)).select(docs.columns)
