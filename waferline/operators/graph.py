"""Connected components of a bipartite graph by iterative minimum-label propagation.

Each round moves labels across both sides with two joins and two aggregates (partial and final,
so a node of very high degree is combined map-side), then lets every left node jump to the label of
its label (pointer jumping), so a long chain of lots and tools converges in a number of rounds that
grows with the logarithm of its length rather than with the length. The driver loop only counts
changed labels;
the label table is checkpointed every round to the shared checkpoint folder so the lineage stays
short and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferline.session import checkpoint_root


def bipartite_components(
    left: DataFrame, edges: DataFrame, left_col: str, right_col: str
) -> tuple[DataFrame, DataFrame]:
    """Label every left node and every right node with the least left id of its component.

    ``left`` holds the distinct left nodes (isolated ones included) and ``edges`` distinct
    (left, right) pairs. Returns (left_col, component) and (right_col, component).
    """
    spark = left.sparkSession
    checkpoint_root(spark)
    edges = edges.select(left_col, right_col).checkpoint()
    labels = left.select(left_col, F.col(left_col).alias("component")).checkpoint()
    while True:
        right = edges.join(labels, left_col).groupBy(right_col).agg(F.min("component").alias("_rc"))
        back = edges.join(right, right_col).groupBy(left_col).agg(F.min("_rc").alias("_lc"))
        moved = labels.join(back, left_col, "left").select(
            left_col,
            F.col("component").alias("_old"),
            F.least(F.col("component"), F.coalesce(F.col("_lc"), F.col("component"))).alias("component"),
        )
        # Every label is a left node id of the same component, so the label's own label may be
        # taken at once.
        parent = labels.select(F.col(left_col).alias("_p"), F.col("component").alias("_pc"))
        nxt = moved.join(parent, moved["component"] == parent["_p"], "left").select(
            left_col,
            F.least(F.col("component"), F.coalesce(F.col("_pc"), F.col("component"))).alias("component"),
            "_old",
        )
        nxt = nxt.withColumn("_changed", F.col("component") < F.col("_old")).drop("_old").checkpoint()
        changed = nxt.filter(F.col("_changed")).limit(1).count()
        labels = nxt.drop("_changed")
        if changed == 0:
            break
    right_labels = edges.join(labels, left_col).groupBy(right_col).agg(F.min("component").alias("component"))
    return labels, right_labels


def connected_components(edges: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """(node, component) of every node of an undirected graph: the component's least node.

    Alternates two steps on the edge table until it no longer changes: every node hands its larger
    neighbours, then its smaller ones, to the least node it knows. Both are a partial aggregate and
    an equi-join, so a node with very many neighbours is combined map-side and split by AQE, and the
    number of rounds grows with the logarithm of the longest path.
    """
    checkpoint_root(edges.sparkSession)
    u, v = F.col("u"), F.col("v")
    links = edges.select(F.col(left_col).alias("u"), F.col(right_col).alias("v")).filter(u != v)
    links = links.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).distinct().checkpoint()
    state = None
    while True:
        both = links.unionByName(links.select(v.alias("u"), u.alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").filter(v > u).select(v.alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(
            F.struct(v.alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v"))
        )).alias("e")).select("e.*").filter(u != v)
        links = small.distinct().checkpoint()
        before, state = state, links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return links.select(u.alias("node"), v.alias("component")).unionByName(
        links.select(v.alias("node"), v.alias("component")).distinct()
    )
