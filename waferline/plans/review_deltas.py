"""Keeping a stored report on runs up to date from the runs whose source rows changed.

A digest of each run's rows in every source table is stored beside the report. The next export is reduced to such
digests as well, and only runs whose digests differ, with the investigations that belong to them, go through the report again.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waferline.operators.core import row_hash
from waferline.session import checkpoint_root, scratch_folder
from waferline.sources.schemas import SCHEMAS
from waferline.sources.sinks import read_partitions, replace_partitions
from waferline.sources.tables import Tables

#: Tables with rows of runs, and their column with the run id; the log names its run by the token.
RUN_TABLES = {
    "instance_status": "instance_id", "output_param": "instance_id", "spc_sample": "instance_id", "wf_instance": "id_",
    "wf_log": None, "wf_token": "processinstance_", "wf_variable": "processinstance_",
}
#: Tables that every run shares. If one of them changes, all runs are reported anew.
SHARED_TABLES = ("wf_definition", "spc_channel", "mfg_week")
_DIGESTS = T.StructType(
    [T.StructField("instance_id", T.LongType()), T.StructField("parent", T.LongType())]
    + [T.StructField(name, T.LongType()) for name in RUN_TABLES] + [T.StructField("shared", T.StringType())]
)


def _sums(hashes: str) -> dict:
    """Two sums over the halves of hashes: they don't depend on the order of rows and can't overflow."""
    return {"low": F.sum(F.col(hashes).bitwiseAND(0xFFFFFFFF)), "high": F.sum(F.shiftrightunsigned(hashes, 32))}


def shared_digest(t: Mapping[str, DataFrame]) -> str:
    """One digest of all rows of the shared tables."""
    sums = [
        tuple(t[name].select(row_hash(SCHEMAS[name].names).alias("h")).agg(*_sums("h").values(), F.count(F.lit(1))).first())
        for name in SHARED_TABLES
    ]
    return hashlib.sha256(str(sums).encode()).hexdigest()


def run_digests(t: Mapping[str, DataFrame]) -> DataFrame:
    """Of each run a digest of its rows in every table (null: it has none there), and its parent run."""

    def hashed(name: str, key: str | None) -> DataFrame:
        parent = F.col("parent_instance_id") if name == "instance_status" else F.lit(None).cast("long")
        rows = t[name].select(F.col(key or "token_").alias("run"), parent.alias("parent"), row_hash(SCHEMAS[name].names).alias("h"))
        if key is None:
            # Summed up by token first, so that a looping run is one row of the join.
            tokens = t["wf_token"].select(F.col("id_").alias("run"), F.col("processinstance_").alias("of"))
            sums = rows.groupBy("run").agg(*[v.alias(k) for k, v in _sums("h").items()])
            rows = sums.join(tokens, "run").select(F.col("of").alias("run"), F.lit(None).cast("long").alias("parent"), "low", "high")
        else:
            rows = rows.select("run", "parent", F.col("h").bitwiseAND(0xFFFFFFFF).alias("low"), F.shiftrightunsigned("h", 32).alias("high"))
        return rows.withColumn("table_name", F.lit(name))

    rows = reduce(DataFrame.unionByName, (hashed(*item) for item in RUN_TABLES.items())).filter(F.col("run").isNotNull())
    here = {name: F.col("table_name") == name for name in RUN_TABLES}
    sums = rows.groupBy(F.col("run").alias("instance_id")).agg(
        F.max("parent").alias("parent"),
        *[F.sum(F.when(at, F.col(half))).alias(f"{half}_{name}") for name, at in here.items() for half in ("low", "high")],
    )
    digests = [F.when(F.col(f"low_{n}").isNotNull(), F.xxhash64(f"low_{n}", f"high_{n}")).alias(n) for n in RUN_TABLES]
    return sums.select("instance_id", "parent", *digests)


def changed_runs(now: DataFrame, before: DataFrame) -> DataFrame:
    """Runs whose digests differ, the tables that they differ in, and the parents they have and had.

    ``change`` is ``new`` or ``gone`` if only one side has the run in ``wf_instance``, else ``changed``.
    """
    before = before.select(*[F.col(c).alias(f"_{c}") for c in ("instance_id", "parent", *RUN_TABLES)])
    both = now.join(before, F.col("instance_id") == F.col("_instance_id"), "full")
    tables = F.array_compact(F.array(*[F.when(~F.col(n).eqNullSafe(F.col(f"_{n}")), F.lit(n)) for n in sorted(RUN_TABLES)]))
    here, there = F.col("wf_instance").isNotNull(), F.col("_wf_instance").isNotNull()
    change = F.when(here & ~there, "new").when(there & ~here, "gone").otherwise("changed")
    found = both.select(
        F.coalesce("instance_id", "_instance_id").alias("instance_id"), change.alias("change"), tables.alias("changed_tables"),
        F.array_compact(F.array("parent", "_parent")).alias("parents"),
    )
    return found.filter(F.size("changed_tables") > 0)


def _written(df: DataFrame, purpose: str) -> DataFrame:
    """``df``, written once, so that Spark knows its size and what reads it doesn't compute it again."""
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def only_runs(t: Mapping[str, DataFrame], runs: DataFrame) -> dict[str, DataFrame]:
    """The tables of runs, reduced to those runs and the investigations that belong to them."""
    children = t["instance_status"].join(runs, F.col("parent_instance_id") == runs["instance_id"], "left_semi").select("instance_id")
    wanted = _written(runs.union(children).distinct(), "wanted_runs").withColumnRenamed("instance_id", "wanted")
    return {
        name: t[name].join(wanted, F.col(key) == F.col("wanted"), "left_semi")
        for name, key in RUN_TABLES.items() if key is not None
    }


def update_by_run(
    spark: SparkSession, t: Tables, report: Callable[[Tables], DataFrame], path: str, partition: str = "ww"
) -> DataFrame:
    """Bring a stored report in line with the source tables and return the runs that changed since the last time.

    ``report`` makes rows with an ``instance_id`` from the tables; a run's rows depend on its own source rows, those of its child
    runs, and the shared tables. The report is stored at ``path`` by ``partition``, and only partitions with a row of an affected run
    are written. The digests follow the report, so after a stopped run the next one makes up for all changes.
    """
    checkpoint_root(spark)
    shared, schema = shared_digest(t), report(t).schema
    digests = _written(run_digests(t), "run_digests")
    table, remembered = os.path.join(path, "report"), os.path.join(path, "digests")
    before, stored = read_partitions(spark, remembered, _DIGESTS), read_partitions(spark, table, schema)
    known = [] if before is None else [r["shared"] for r in before.select("shared").distinct().collect()]
    changes = _written(changed_runs(digests, spark.createDataFrame([], _DIGESTS) if before is None else before), "changed_runs")
    if known == [shared]:
        if changes.isEmpty():
            return changes.drop("parents")
        affected = _written(
            changes.select("instance_id").union(changes.select(F.explode("parents"))).distinct(), "affected_runs"
        )
        fresh = report(t.with_frames(**only_runs(t, affected))).join(affected, "instance_id", "left_semi")
        fresh = _written(fresh.select(*schema.names), "fresh_rows")
        places = fresh.select(partition)
        if stored is not None:
            places = places.union(stored.join(affected, "instance_id", "left_semi").select(partition))
        emptied = [r[0] for r in places.distinct().collect()]  # at most one value for each partition
        if stored is not None:
            here = F.col(partition).isin([p for p in emptied if p is not None])
            here = here | F.col(partition).isNull() if None in emptied else here
            fresh = fresh.unionByName(stored.select(*schema.names).filter(here).join(affected, "instance_id", "left_anti"))
    else:
        fresh = report(t)
        emptied = [] if stored is None else [r[0] for r in stored.select(partition).distinct().collect()]
    if known != [shared] or emptied:
        replace_partitions(fresh, table, partition, emptied=emptied)
    replace_partitions(digests.withColumn("shared", F.lit(shared)), remembered, "shared", emptied=known)
    return changes.drop("parents")


def stored_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The report that ``update_by_run`` keeps at ``path``."""
    found = read_partitions(spark, os.path.join(path, "report"), schema)
    return spark.createDataFrame([], schema) if found is None else found.select(*schema.names)
