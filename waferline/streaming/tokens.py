"""Latest position of every workflow token, kept current from the workflow-log stream.

Each micro-batch is first reduced to one row per token (the newest ``leave_``, ties to the
greatest log id), so the looping run that writes a tenth of the log is one row per batch. The
reduced rows are added to the table as a part of their own, and a reader takes the newest row of each token. What a batch
writes follows its size, then, and not that of the table; after many batches their parts are merged into one.
A late log row with an older time never wins, and replaying a batch after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from waferline.sources.sinks import add_part, read_parts

POSITIONS = T.StructType([
    T.StructField("token_", T.LongType()), T.StructField("node_", T.LongType()), T.StructField("leave_", T.TimestampNTZType()),
    T.StructField("log_id", T.LongType()),
])
#: Parts that the table has at most before they are merged.
MOST_PARTS = 50


def _newest(rows: DataFrame, log_id: str) -> DataFrame:
    """One row per token: the one with the greatest (``leave_``, log id)."""
    best = rows.groupBy("token_").agg(F.max(F.struct("leave_", F.col(log_id).alias("log_id"), "node_")).alias("_b"))
    return best.select("token_", "_b.node_", "_b.leave_", "_b.log_id")


def newest_leave_per_token(log: DataFrame) -> DataFrame:
    """The newest node-leave row of each token of a log."""
    return _newest(log.filter(F.col("leave_").isNotNull()), "id_")


def add_positions(spark: SparkSession, batch: DataFrame, batch_id: int, table_path: str, most_parts: int = MOST_PARTS) -> None:
    """Add a batch of log rows to the position table at ``table_path``. A batch that is repeated replaces its own part."""
    add_part(newest_leave_per_token(batch), table_path, f"batch-{batch_id}")
    parts, rows = read_parts(spark, table_path, POSITIONS)
    if len(parts) > most_parts:
        add_part(_newest(rows, "log_id"), table_path, "merged", instead_of=parts)


def start_token_position_stream(
    spark: SparkSession, log_stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Keep the table current with every micro-batch of the log stream; offsets live in ``checkpoint``."""

    def add(batch: DataFrame, batch_id: int) -> None:
        add_positions(spark, batch, batch_id, table_path)

    writer = log_stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_positions(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest position of every token that has left a node so far."""
    return _newest(read_parts(spark, table_path, POSITIONS)[1], "log_id")
