"""Daily alarm summaries against exact counts and ranks over the alarms themselves."""

import datetime as dt
import math
import os
from bisect import bisect_left, bisect_right
from collections import defaultdict

from pyspark.sql import functions as F

from waferline.plans.alarm_sketches import _alarms, answers, store_alarm_summaries, trailing_answers
from waferline.sources.tables import Tables


def _check(found, alarms):
    """Compare an answer with the (lot, delay) of the alarms it is about."""
    lots, delays = {lot for lot, _ in alarms if lot is not None}, sorted(d for _, d in alarms)
    n = len(delays)
    assert found.alarms == n
    assert found.est_lots == len(lots) if len(lots) < 20 else abs(found.est_lots - len(lots)) <= 0.05 * len(lots)
    for q, value in ((0.5, found.p50_delay), (0.99, found.p99_delay)):
        rank, slack = math.ceil(q * n), max(1, 0.01 * n)
        assert bisect_left(delays, value) + 1 - slack <= rank <= bisect_right(delays, value) + slack


def test_summaries_answer_for_any_days_and_follow_late_alarms(spark, data_root, tmp_path):
    t = Tables(spark, os.path.join(data_root, "odd"))
    feed = t["alarm_history"]
    early = t.with_frames(alarm_history=feed.filter(F.col("alarm_id") % 50 != 0))
    store_alarm_summaries(spark, early, str(tmp_path))
    summaries = store_alarm_summaries(spark, t, str(tmp_path))
    runs = len(list((tmp_path / "data").glob("run=*")))
    assert store_alarm_summaries(spark, t, str(tmp_path)).count() == summaries.count()
    assert len(list((tmp_path / "data").glob("run=*"))) == runs == 2
    by_day = defaultdict(list)
    for r in _alarms(t).collect():
        by_day[r.frame_equip_id, r.day].append((r.lot, r.delay))
    found = trailing_answers(summaries).collect()
    assert {(r.frame_equip_id, r.day) for r in found} == set(by_day) and len(found) == len(by_day)
    for r in found:
        _check(r, [a for back in range(28) for a in by_day.get((r.frame_equip_id, r.day - dt.timedelta(days=back)), [])])
    # All tools over half a year, from days in any order.
    first, last = dt.date(2026, 7, 1), dt.date(2026, 12, 31)
    whole = answers(summaries.filter(F.col("day").between(first, last)).repartition(7, F.rand(1))).first()
    _check(whole, [a for (_, day), some in by_day.items() if first <= day <= last for a in some])
