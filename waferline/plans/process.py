"""Process mining over the workflow log: node dwell times, path variants and stuck tokens."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferline.config import ReportConfig
from waferline.functions import timecalc as TC
from waferline.operators.core import broadcast_if_small
from waferline.operators.ordered import collapse_paths
from waferline.plans import workflow as W

Tbl = Mapping[str, DataFrame]


def _node_leaves(t: Tbl) -> DataFrame:
    log = t["wf_log"]
    return log.filter((F.col("class_") == "N") & F.col("node_").isNotNull() & F.col("leave_").isNotNull())


def node_dwell_times(t: Tbl) -> DataFrame:
    """Visits, mean and maximum dwell (minutes from enter to leave) per workflow node.

    Every node-leave row counts, loops of one token included; the aggregate is partial per
    partition, so a hot looping token does not concentrate work."""
    rows = _node_leaves(t).withColumn("_dwell", TC.minutes_between("enter_", "leave_"))
    per = rows.groupBy("node_").agg(
        F.count(F.lit(1)).alias("visits"), F.avg("_dwell").alias("avg_minutes"), F.max("_dwell").alias("max_minutes")
    )
    nodes = broadcast_if_small(W.template_nodes(t).select("node_id", "node_name", "template_id"))
    out = per.join(nodes, per["node_"] == nodes["node_id"], "left")
    return out.select(
        F.col("node_").alias("node_id"), "node_name", "template_id", "visits", "avg_minutes", "max_minutes"
    )


def process_variants(t: Tbl, partitions: int | None = None) -> DataFrame:
    """Runs per template and variant: the ordered path of nodes the run's root token left.

    The path orders the root token's node-leave rows by leave time then log id, names each node
    ('?' if unknown), collapses consecutive repeats of one node and joins the names with '>'; runs without
    such rows have the empty variant. Paths are built by ``collapse_paths``, which splits a long
    looping token over several tasks.
    """
    runs = W.runs_with_template(t, None).select("instance_id", "roottoken_", "template_name")
    roots = runs.select(F.col("roottoken_").alias("token_")).distinct()
    leaves = _node_leaves(t).select("token_", "node_", "leave_", "id_").join(roots, "token_", "left_semi")
    nodes = broadcast_if_small(W.template_nodes(t).select("node_id", "node_name"))
    named = leaves.join(nodes, leaves["node_"] == nodes["node_id"], "left").select(
        "token_", "leave_", "id_", "node_", F.coalesce(F.col("node_name"), F.lit("?")).alias("_name")
    )
    paths = collapse_paths(named, "token_", ["leave_", "id_"], "_name", ">", partitions, same="node_")
    out = runs.join(paths, runs["roottoken_"] == paths["token_"], "left").select(
        "template_name", F.coalesce(F.col("path"), F.lit("")).alias("variant")
    )
    return out.groupBy("template_name", "variant").agg(F.count(F.lit(1)).alias("runs"))


def stuck_tokens(t: Tbl, cfg: ReportConfig) -> DataFrame:
    """Open runs whose root token has not left a node for ``cfg.stale_days`` days."""
    as_of = TC.ts_lit(cfg.as_of)
    runs = W.runs_with_template(t, None).filter(F.col("end_").isNull() & (F.col("start_") <= as_of))
    log = t["wf_log"].filter(F.col("leave_") <= as_of)
    last = log.groupBy("token_").agg(F.max("leave_").alias("last_leave"))
    rows = runs.join(last, runs["roottoken_"] == last["token_"], "left")
    stale = TC.ts_lit(cfg.as_of - dt.timedelta(days=cfg.stale_days))
    rows = rows.filter(F.col("last_leave").isNull() | (F.col("last_leave") < stale))
    return rows.select(
        "instance_id",
        "template_name",
        "last_leave",
        TC.days_between(F.coalesce(F.col("last_leave"), F.col("start_")), as_of).alias("idle_days"),
    )
