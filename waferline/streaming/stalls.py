"""Notices of runs that stand still, from the workflow log as it is written."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from waferline.streaming.state import state_for_cores

#: Log rows that are written later than this after their event are left out.
LOG_LATENESS_DAYS = 7
#: Root tokens are followed in so many groups: a call of Python for each token would take longer than the work itself.
TOKEN_GROUPS = 1024
_DAY = 86_400_000_000  # microseconds
_NONE, _NEVER = -(2**63), 2**63 - 1
_RUN = ["token", "instance_id", "definition", "started", "ended"]
_MOVE = ["token", "instance_id", "moved"]
_STATE = ", ".join(f"{table}_{c} array<long>" for table, columns in (("run", _RUN), ("move", _MOVE)) for c in columns)
_NOTICE = "instance_id long, definition long, last_move long, due_at long"


def _last(keys: np.ndarray) -> np.ndarray:
    """The place of each key's last row, in the order of the keys."""
    order = np.argsort(keys, kind="stable")
    return order[np.append(keys[order][1:] != keys[order][:-1], True)] if len(keys) else order


def thin_moves(token: np.ndarray, moved: np.ndarray, stale: int) -> np.ndarray:
    """The places of each token's first and last move in every stretch of ``stale`` microseconds, by token and time.

    Those between them can't be the last before a stall, nor the first after one. A token that loops leaves few rows this way.
    """
    order = np.lexsort((moved, token))
    token, stretch = token[order], moved[order] // stale
    edge = np.append(True, (token[1:] != token[:-1]) | (stretch[1:] != stretch[:-1]))
    return order[edge[:len(order)] | np.append(edge[1:], True)[:len(order)]]


def follow_tokens(stale_days: int) -> Callable:
    """The step that follows a group of root tokens: it takes new moves, sends due notices and sets the next timer.

    State holds the runs and their moves that may still prove to be the last before a stall. Whether one is can be told once the
    latest possible log row of the days after it has come in. Times are microseconds; a move without a run has ``_NONE`` for its
    ``instance_id``, a run without an end ends ``_NEVER``. The columns are plain arrays: a batch calls this for every group, and
    data frames would take longer to set up than the work on their few rows.
    """
    stale, late = stale_days * _DAY, LOG_LATENESS_DAYS * _DAY

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if key[0] is None or pd.isna(key[0]):
            # Rows without a token only show that time goes on.
            return
        now = state.getCurrentWatermarkMs() * 1000
        kept = [np.array(c, "int64") for c in (state.get if state.exists else [[]] * len(_RUN + _MOVE))]
        known, (token, of_run, moved) = kept[:len(_RUN)], kept[len(_RUN):]
        sent, logged = [known], [(token[of_run == _NONE], moved[of_run == _NONE])]
        for batch in batches:
            rows = [batch[c].to_numpy("int64") for c in ("token", "instance_id", "definition", "moved", "ended")]
            is_run = rows[1] != _NONE
            sent.append([c[is_run] for c in rows])
            tokens, times = rows[0][~is_run], rows[3][~is_run]
            few = thin_moves(tokens, times, stale)
            logged.append((tokens[few], times[few]))

        # Of a run that is sent again the latest row counts, and the latest end.
        every = [np.concatenate(c) for c in zip(*sent)]
        runs = [c[_last(every[1])] for c in every]
        with_end = np.flatnonzero(every[4] != _NEVER)
        with_end = with_end[_last(every[1][with_end])]
        run_token, run_id, definition, started, ended = runs
        ended[:] = _NEVER
        ended[np.searchsorted(run_id, every[1][with_end])] = every[4][with_end]

        # Moves of known runs, the start of each new one, and the moves of its token.
        new = ~np.isin(every[1], known[1])
        token, logged_at = (np.concatenate(c) for c in zip(*logged))
        by_token = np.argsort(run_token, kind="stable")
        first, end = (np.searchsorted(run_token[by_token], token, side) for side in ("left", "right"))
        runs_of = end - first
        nth = np.arange(runs_of.sum()) - np.repeat(np.cumsum(runs_of) - runs_of, runs_of)
        run = np.concatenate([
            np.searchsorted(run_id, of_run[of_run != _NONE]), np.searchsorted(run_id, every[1][new]), by_token[np.repeat(first, runs_of) + nth],
        ])
        moved = np.concatenate([moved[of_run != _NONE], every[3][new], np.repeat(logged_at, runs_of)])

        # A child token, or one whose run comes with the next rows; the run starts before its token moves.
        alone, alone_at = token[runs_of == 0], logged_at[runs_of == 0]
        few = thin_moves(alone, alone_at, stale)
        alone, alone_at = alone[few], alone_at[few]
        latest = alone_at[np.searchsorted(alone, alone, "right") - 1]
        alone, alone_at, latest = alone[latest > now], alone_at[latest > now], latest[latest > now]

        order = np.lexsort((moved, run))
        order = order[moved[order] >= started[run[order]]]
        run, moved = run[order], moved[order]
        due_at = moved + stale
        stalls = ended[run] > due_at
        stalls[:-1] &= (run[1:] != run[:-1]) | (moved[1:] > due_at[:-1])
        due = stalls & (due_at + late <= now)
        pending = stalls & ~due

        # An open run without a pending move waits for its next move.
        open_runs = ended > now - late
        stay = open_runs.copy()
        stay[run[pending]] = True
        if not stay.any() and not len(alone):
            state.remove()
        else:
            moves = [
                np.concatenate(c)
                for c in ((run_token[run[pending]], alone), (run_id[run[pending]], np.full(len(alone), _NONE)), (moved[pending], alone_at))
            ]
            state.update(tuple(c.tolist() for c in [*(c[stay] for c in runs), *moves]))
            times = np.concatenate([due_at[pending] + late, ended[open_runs & (ended != _NEVER)] + late, latest])
            if len(times):
                state.setTimeoutTimestamp(int(times.min()) // 1000 + 1)
        if due.any():
            yield pd.DataFrame({"instance_id": run_id[run[due]], "definition": definition[run[due]], "last_move": moved[due], "due_at": due_at[due]})

    return follow


def stall_notices(
    log: DataFrame, runs: DataFrame, definitions: DataFrame, stale_days: int = 14, sent_at: str = "start_"
) -> DataFrame:
    """One notice for each time that a run's root token hasn't moved for ``stale_days``, long stalls included once.

    ``log`` is the workflow log in the order it is written and ``runs`` the workflow runs in order of their column ``sent_at``. A feed
    with such a column of its own may send a run again once it has ended. Notices need no further row of their run: they are due
    when both streams have gone on far enough. State of a run is freed after its end.
    """

    def micros(column: str):
        return F.unix_micros(F.col(column).cast("timestamp"))

    none, never = F.lit(_NONE).cast("long"), F.lit(_NEVER).cast("long")
    begun = runs.select(
        F.when(F.col("start_").isNotNull(), F.col("roottoken_")).alias("token"), F.col(sent_at).cast("timestamp").alias("seen_at"),
        micros("start_").alias("moved"), F.col("id_").alias("instance_id"),
        F.coalesce("processdefinition_", none).alias("definition"), F.coalesce(micros("end_"), never).alias("ended"),
    )
    timely = F.col("date_") <= F.col("leave_") + F.expr(f"INTERVAL {LOG_LATENESS_DAYS} DAYS")
    # Rows without a token are no moves but tell how far the log has come.
    moved = log.filter(F.col("token_").isNull() | timely).select(
        F.col("token_").alias("token"), F.col("date_").cast("timestamp").alias("seen_at"), micros("leave_").alias("moved"),
        none.alias("instance_id"), none.alias("definition"), never.alias("ended"),
    )
    events = begun.withWatermark("seen_at", "1 hour").unionByName(moved.withWatermark("seen_at", "1 hour"))
    group = F.when(F.col("token").isNotNull(), F.pmod(F.xxhash64("token"), F.lit(TOKEN_GROUPS)))
    notices = events.withColumn("token_group", group).groupBy("token_group").applyInPandasWithState(
        follow_tokens(stale_days), _NOTICE, _STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    names = definitions.select(F.col("id_").alias("definition"), F.col("name_").alias("template_name"))
    return notices.join(names, "definition", "left").select(
        "instance_id", "template_name",
        *[F.timestamp_micros(c).cast("timestamp_ntz").alias(c) for c in ("last_move", "due_at")],
    )


def start_stall_notice_stream(
    log: DataFrame, runs: DataFrame, definitions: DataFrame, sink_path: str, checkpoint: str, sent_at: str = "start_",
    available_now: bool = False,
) -> StreamingQuery:
    """Append each notice to a Parquet table once."""
    writer = stall_notices(log, runs, definitions, sent_at=sent_at).writeStream.format("parquet").outputMode("append")
    writer = writer.option("checkpointLocation", checkpoint).option("path", sink_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with state_for_cores(log.sparkSession):
        return writer.start()
