"""Sequences of alarm codes before observations, as early warnings."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferline.functions.text import alarm_code
from waferline.plans import workflow as W

_HOUR = 3_600_000_000  # microseconds
_CODES = ["code_1", "code_2", "code_3"]


def windows_with_patterns(times: dict[str, np.ndarray], first: np.ndarray, last: np.ndarray) -> Counter:
    """How many windows (first and last time, both included) hold each sequence of two or three codes in strict order of time.

    ``times`` has the sorted times of each code. Going back from a window's end, the latest place of each code leaves the most room
    for the codes before it, so only that one is looked at.
    """
    found = Counter()

    def before(code: str, at: np.ndarray) -> np.ndarray:
        """The latest time of a code before each of the given ones, or the least number."""
        places = np.searchsorted(times[code], at) - 1
        return np.where(places >= 0, times[code][places], np.iinfo(np.int64).min)

    def go_back(codes: tuple, at: np.ndarray, first: np.ndarray) -> None:
        for code in times:
            reached = before(code, at)
            inside = reached >= first
            if inside.any():
                sequence = (code, *codes)
                if codes:
                    found[sequence] += int(inside.sum())
                if len(sequence) < 3:
                    go_back(sequence, reached[inside], first[inside])

    go_back((), last + 1, first)
    return found


def alarm_patterns_before_excursions(t: Mapping[str, DataFrame], hours: int = 24, least_pairs: int = 5) -> DataFrame:
    """Sequences of two or three alarm codes on a tool in the ``hours`` before its observations, against the same time before that.

    A pair is a run and one of its process tools. ``case_pairs`` and ``control_pairs`` count the pairs with the sequence in the hours before the
    run and in as many hours before those. Sequences of fewer than ``least_pairs`` case pairs are left out. Alarms and windows
    meet by tool and day, and a day reports counts only, so a noisy tool is spread over its days.
    """
    def micros(column: str):
        return F.unix_micros(F.col(column).cast("timestamp"))

    def day(time: str):
        return F.expr(f"{time} div {24 * _HOUR}")

    alarms = t["alarm_history"].select(F.col("frame_equip_id").alias("tool"), alarm_code("default_text").alias("code"), micros("issue_datetime").alias("at"))
    alarms = alarms.dropna().distinct()
    # A window reaches back over as many days as its hours can touch.
    reach = F.sequence(day("at"), day("at") + -(-hours // 24))
    alarms = alarms.withColumn("day", F.explode(reach))
    tools = t["spc_sample"].filter(F.col("exval_07").isNotNull()).select("instance_id", F.col("exval_07").alias("tool")).distinct()
    pairs = W.observation_runs(t).select("instance_id", micros("start_").alias("start")).join(tools, "instance_id")
    span = hours * _HOUR
    # The earlier window ends just before the later one begins.
    both = F.array(
        F.struct(F.lit(True).alias("case"), (F.col("start") - span).alias("first"), F.col("start").alias("last")),
        F.struct(F.lit(False).alias("case"), (F.col("start") - 2 * span).alias("first"), (F.col("start") - span - 1).alias("last")),
    )
    windows = pairs.select("tool", F.explode(both).alias("w")).select("tool", "w.*").withColumn("day", day("last"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cases, controls = Counter(), Counter()

        def close(parts: list[pd.DataFrame]) -> None:
            """Count the windows of one tool and day."""
            rows = pd.concat(parts)
            alarm = rows["code"].notna().to_numpy()
            if not alarm.any() or alarm.all():
                return
            codes, at = rows["code"].to_numpy()[alarm], np.sort(rows["first"].to_numpy()[alarm])
            order = np.argsort(rows["first"].to_numpy()[alarm], kind="stable")
            times = {code: at[codes[order] == code] for code in set(codes)}
            for case, total in ((True, cases), (False, controls)):
                some = rows[~alarm & (rows["case"] == case).to_numpy()]
                if len(some):
                    total.update(windows_with_patterns(times, some["first"].to_numpy(), some["last"].to_numpy()))

        key, parts = None, []
        for batch in batches:
            for found, rows in batch.groupby(["tool", "day"], sort=False):
                if found != key and parts:
                    close(parts)
                    parts = []
                key = found
                parts.append(rows)
        if parts:
            close(parts)
        rows = [(*codes, None)[:3] + (cases[codes], controls[codes]) for codes in cases.keys() | controls.keys()]
        yield pd.DataFrame(rows, columns=[*_CODES, "case_pairs", "control_pairs"])

    # Alarms and windows of a tool and day follow each other in one task, which holds one such day at a time.
    events = windows.withColumn("code", F.lit(None).cast("string")).unionByName(
        alarms.select("tool", "day", "code", F.col("at").alias("first"), F.col("at").alias("last"), F.lit(False).alias("case"))
    )
    counted = events.repartition("tool", "day").sortWithinPartitions("tool", "day").mapInPandas(
        count, "code_1 string, code_2 string, code_3 string, case_pairs long, control_pairs long"
    )
    totals = counted.groupBy(*_CODES).agg(F.sum("case_pairs").alias("case_pairs"), F.sum("control_pairs").alias("control_pairs"))
    lift = F.when(F.col("control_pairs") > 0, F.col("case_pairs") / F.col("control_pairs"))
    return totals.filter(F.col("case_pairs") >= least_pairs).withColumn("lift", lift)
