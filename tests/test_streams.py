"""Streams, restarted after every slice of their feeds, against the batch reports and hand-made results."""

import datetime as dt
from random import Random

import pandas as pd
from pyspark.sql import functions as F

from waferline.plans.alarms import alarm_observation_link, alarm_storm_sessions
from waferline.sources.schemas import SCHEMAS
from waferline.streaming.alarms import start_alarm_storm_stream
from waferline.streaming.stalls import follow_tokens, start_stall_notice_stream

START = dt.datetime(2026, 3, 1)


def test_storm_stream_equals_batch_after_restarts(spark, tmp_path):
    schema = SCHEMAS["alarm_history"]

    def rows(alarms):
        """Made-up alarms from (id, tool, code, seconds after the start)."""
        known = [
            {"alarm_id": i, "frame_equip_id": tool, "default_text": code, "issue_datetime": START + dt.timedelta(seconds=at)}
            for i, tool, code, at in alarms
        ]
        return spark.createDataFrame([tuple(k.get(f.name) for f in schema.fields) for k in known], schema).coalesce(1)

    day = 86_400
    slices = [
        # Exactly ten minutes apart joins, a second more doesn't; the third alarm of tool A comes late.
        [(i, "A", f"IS012-{i % 2}", 600 * i) for i in (0, 1, 3, 4, 5)] + [(10 + i, "B", "IS012-2", 601 * i) for i in range(6)],
        [(2, "A", "IS012-2", 1200), (3, "A", "IS012-1", 1800), (30, "C", None, 2 * day)],
        [(40 + i, "B", "IS012-3", 3 * day + i) for i in range(5)] + [(50 + i, None, "IS012-3", 3 * day + i) for i in range(9)],
    ]
    # Rows without a tool, days later, close the last storms.
    closing = [[(None, None, None, 10 * day)], [(None, None, None, 11 * day)]]
    feed = spark.readStream.schema(schema).parquet(str(tmp_path / "feed" / "*"))
    for i, part in enumerate(slices + closing):
        rows(part).write.parquet(str(tmp_path / "feed" / f"slice-{i}"))
        start_alarm_storm_stream(feed, str(tmp_path / "storms"), str(tmp_path / "checkpoint"), available_now=True).awaitTermination()
    found = spark.read.parquet(str(tmp_path / "storms"))
    want = alarm_storm_sessions({"alarm_history": rows(sum(slices, []))})
    assert sorted(map(tuple, found.select(want.columns).collect())) == sorted(map(tuple, want.collect()))
    assert {(r.frame_equip_id, r.alarms, r.codes) for r in found.collect()} == {("A", 6, 3), ("B", 5, 1)}


def _frame(spark, name, rows):
    """Made-up rows of a source table, given as dicts."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema).coalesce(1)


def _land(spark, path, name, rows):
    """Write rows as the next slice of a feed."""
    _frame(spark, name, rows).write.mode("append").parquet(str(path / name))


def _feed(spark, path, name):
    return spark.readStream.schema(SCHEMAS[name]).parquet(str(path / name))


def _day(days):
    return START + dt.timedelta(days=days)


DEFINITIONS = [{"id_": 1, "name_": "F10_DF_Observation"}, {"id_": 2, "name_": "Other"}]


def test_stalled_runs_are_told_once_and_forgotten_at_their_end(spark, tmp_path):
    _land(spark, tmp_path, "wf_definition", DEFINITIONS)
    definitions = spark.read.parquet(str(tmp_path / "wf_definition"))

    def move(token, left, written=None):
        return {"token_": token, "leave_": _day(left), "date_": _day(left if written is None else written)}

    slices = [
        # Run 1 stalls twice. Run 2 moves in time, by a row written late. Run 3 never moves. Token 9 belongs to no run.
        (0, [{"id_": i, "processdefinition_": 3 - i, "roottoken_": 10 * i, "start_": _day(0)} for i in (1, 2, 3)], [move(10, 1), move(9, 2), move(20, 3)]),
        (20, [{"id_": 4, "processdefinition_": 1, "roottoken_": 40, "start_": _day(20)}], [move(10, 20), move(20, 16, 22)]),
        # Runs are sent again with their end.
        (30, [{"id_": 2, "processdefinition_": 1, "roottoken_": 20, "start_": _day(0), "end_": _day(29)},
              {"id_": 4, "processdefinition_": 1, "roottoken_": 40, "start_": _day(20), "end_": _day(30)}], []),
    ]
    # Rows without a token show that time goes on.
    slices += [(d, [{}], [{"date_": _day(d)}]) for d in (31, 60, 61)]
    for day, runs, log in slices:
        sent = _frame(spark, "wf_instance", runs).withColumn("sent_at", F.lit(_day(day)).cast("timestamp_ntz"))
        sent.write.parquet(str(tmp_path / "sent" / f"slice-{day}"))
        _land(spark, tmp_path, "wf_log", log)
        query = start_stall_notice_stream(
            _feed(spark, tmp_path, "wf_log"), spark.readStream.schema(sent.schema).parquet(str(tmp_path / "sent" / "*")), definitions,
            str(tmp_path / "notices"), str(tmp_path / "checkpoint"), "sent_at", available_now=True,
        )
        query.awaitTermination()
    found = sorted((r.instance_id, (r.last_move - START).days, (r.due_at - START).days, r.template_name) for r in spark.read.parquet(str(tmp_path / "notices")).collect())
    assert found == [(1, 1, 15, "Other"), (1, 20, 34, "Other"), (3, 0, 14, None)]
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2  # the runs that are still open


class _State:
    """The state of one group, held in memory."""

    exists, get, wake = False, None, None

    def __init__(self, now):
        self.now = now

    def getCurrentWatermarkMs(self):
        return self.now

    def update(self, value):
        self.exists, self.get = True, value

    def remove(self):
        self.exists, self.get = False, None

    def setTimeoutTimestamp(self, at):
        assert at > self.now
        self.wake = at


def test_stalls_of_a_group_equal_plain_counting():
    """Made-up runs, open and ended, with a token that loops, in slices of ten days, against every pair of moves that follow each other."""
    day, none, never = 86_400_000_000, -(2**63), 2**63 - 1
    random = Random(3)
    for trial in range(60):
        ended = trial % 3
        runs = []
        for i in range(random.randint(1, 5)):
            start = random.randint(0, 60) * day
            runs.append((100 + i, i, 7, start, start + random.randint(1, 90) * day if ended and random.random() < ended / 2 else never))
        moves = [(random.choice(runs)[0], none, none, random.randint(0, 400) * day // 4, never) for _ in range(random.randint(0, 12))]
        moves += [(100, none, none, runs[0][3] + i * day // 40, never) for i in range(1000)]
        follow, state, found = follow_tokens(14), _State(0), []
        for until in range(10, 200, 10):
            rows = [r for r in runs + moves if (until - 10) * day <= r[3] < until * day]
            batch = pd.DataFrame(rows, columns=["token", "instance_id", "definition", "moved", "ended"], dtype="int64")
            for batches in ([batch[::2], batch[1::2]] if rows else []), []:
                if batches or (state.wake and state.wake <= state.now):
                    state.wake = None
                    found += [tuple(r) for out in follow((1,), iter(batches), state) for r in out.itertuples(index=False)]
                state.now = max(state.now, until * 86_400_000 - 1)
        want = []
        for token, run, definition, start, end in runs:
            times = sorted({start} | {m[3] for m in moves if m[0] == token and m[3] > start}) + [never]
            want += [(run, definition, a, a + 14 * day) for a, b in zip(times, times[1:]) if a + 14 * day < min(b, end)]
        assert sorted(found) == sorted(want), trial
