"""What observations with the same root cause have in common."""

from __future__ import annotations

import math
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferline.plans.past_cases import closed_cases

#: Parts of a combination and the sample columns that hold them.
PARTS = {"tool": "exval_07", "recipe": "exval_10", "step": "exval_06", "position": "exval_11"}


def chance_of_hits(hits: int, drawn: int, marked: int, total: int) -> float:
    """Chance that ``drawn`` of ``total`` items, drawn without replacement, hold at least ``hits`` of the ``marked`` ones."""

    def ways(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    least, most = max(0, drawn + marked - total), min(drawn, marked)
    if hits <= least:
        return 1.0
    # The terms shrink away from the mean, so the tail on the far side of it is summed up, as far as it counts.
    upper = hits * total > drawn * marked
    at = hits if upper else hits - 1
    term = math.exp(ways(marked, at) + ways(total - marked, drawn - at) - ways(total, drawn))
    tail = 0.0
    while term > tail * 1e-17 and least <= at <= most:
        tail += term
        up, down = (marked - at) * (drawn - at), at * (total - marked - drawn + at)
        if upper:
            term *= up / ((at + 1) * (total - marked - drawn + at + 1))
            at += 1
        else:
            term *= down / ((marked - at + 1) * (drawn - at + 1))
            at -= 1
    return min(1.0, tail if upper else 1 - tail)


def _chances(hits: pd.Series, drawn: pd.Series, marked: pd.Series, total: pd.Series) -> pd.Series:
    return pd.Series([chance_of_hits(*map(int, numbers)) for numbers in zip(hits, drawn, marked, total)], dtype="float64")


def excursion_commonality(t: Mapping[str, DataFrame], least_runs: int = 5) -> DataFrame:
    """Combinations of tool, recipe, step and position among the closed cases of each root cause.

    A run has a combination if one of its samples does. ``p_value`` is the chance to find as many runs with the root cause among
    those with the combination if the two had nothing to do with each other; ``p_adjusted`` allows for the number of root causes and
    combinations looked at. Combinations of fewer than ``least_runs`` cases are left out.
    """
    cases = closed_cases(t).select("instance_id", "root_cause")
    samples = t["spc_sample"].select("instance_id", *[F.col(c).alias(part) for part, c in PARTS.items()]).distinct()
    samples = samples.join(cases.select("instance_id").distinct(), "instance_id", "left_semi")

    def combination(mask: int):
        inside = {part: bool(mask >> i & 1) for i, part in enumerate(PARTS)}
        whole = F.lit(True)
        for part, is_in in inside.items():
            whole = whole & F.col(part).isNotNull() if is_in else whole
        # Parts outside the combination are empty texts for now, so that combinations can be joined.
        return F.when(whole, F.struct(F.lit(mask).alias("mask"), *[(F.col(p) if i else F.lit("")).alias(p) for p, i in inside.items()]))

    every = F.array_compact(F.array(*[combination(mask) for mask in range(1, 2 ** len(PARTS))]))
    key = ["mask", *PARTS]
    has = samples.select("instance_id", F.explode(every).alias("c")).select("instance_id", "c.*").distinct()
    frequent = has.groupBy(*key).agg(F.count(F.lit(1)).alias("combination_runs")).filter(F.col("combination_runs") >= least_runs)
    common = has.join(frequent, key).join(cases, "instance_id").groupBy("root_cause", *key, "combination_runs").agg(
        F.count(F.lit(1)).alias("common_runs")
    )
    causes = cases.groupBy("root_cause").agg(F.count(F.lit(1)).alias("cause_runs"))
    total = cases.agg(F.count_distinct("instance_id")).scalar()
    tests = causes.agg(F.count(F.lit(1))).scalar() * frequent.agg(F.count(F.lit(1))).scalar()
    chance = F.pandas_udf(_chances, "double")
    found = common.join(causes, "root_cause").withColumn("p_value", chance("common_runs", "combination_runs", "cause_runs", total))
    return found.select(
        "root_cause", *[F.when(F.col("mask").bitwiseAND(1 << i) > 0, F.col(part)).alias(part) for i, part in enumerate(PARTS)],
        "cause_runs", "combination_runs", "common_runs", "p_value", F.least(F.col("p_value") * tests, F.lit(1.0)).alias("p_adjusted"),
    )
