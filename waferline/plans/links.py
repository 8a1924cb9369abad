"""Audit of the references between source tables, and proposals to mend them."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: References that the reports join on, as (child column, parent column).
LINKS = (
    ("wf_instance.processdefinition_", "wf_definition.id_"),
    ("wf_instance.roottoken_", "wf_token.id_"),
    ("wf_instance.id_", "instance_status.instance_id"),
    ("wf_token.processinstance_", "wf_instance.id_"),
    ("wf_token.node_", "wf_definition.nodes.id_"),
    ("wf_log.token_", "wf_token.id_"),
    ("wf_log.node_", "wf_definition.nodes.id_"),
    ("wf_variable.processinstance_", "wf_instance.id_"),
    ("instance_status.instance_id", "wf_instance.id_"),
    ("instance_status.parent_instance_id", "wf_instance.id_"),
    ("output_param.instance_id", "instance_status.instance_id"),
    ("spc_sample.instance_id", "wf_instance.id_"),
    ("spc_sample.ch_id", "spc_channel.ch_id"),
    ("spc_sample.exval_07", "equipment_snapshot.equip_id"),
    ("alarm_history.frame_equip_id", "equipment_snapshot.equip_id"),
)


def _counts(t: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Each value of a column, without trailing blanks, and its number of rows."""
    table, column = name.split(".", 1)
    values = t[table].select(F.col(column).alias("value"))
    if isinstance(values.schema["value"].dataType, T.ArrayType):
        values = values.select(F.explode("value").alias("value"))
    if isinstance(values.schema["value"].dataType, T.StringType):
        values = values.select(F.rtrim("value").alias("value"))
    return values.groupBy("value").agg(F.count(F.lit(1)).alias("n"))


def source_link_audit(t: Mapping[str, DataFrame]) -> DataFrame:
    """For each reference the child's rows, those without a value, and those whose value has no parent row.

    Both sides are counted per value before they are joined, so a value that very many rows share is one
    row of the join.
    """

    def audit(child: str, parent: str) -> DataFrame:
        known = _counts(t, parent).select("value", F.lit(True).alias("known"))
        orphan = F.col("value").isNotNull() & F.col("known").isNull()
        found = _counts(t, child).join(known, "value", "left").agg(
            F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_rows"),
            F.sum(F.when(orphan, F.col("n"))).alias("orphan_rows"), F.count(F.when(orphan, F.lit(1))).alias("orphan_values"),
        ).fillna(0)
        return found.select(F.lit(child).alias("child"), F.lit(parent).alias("parent"), *found.columns)

    return reduce(DataFrame.unionByName, (audit(*link) for link in LINKS))


def _spellings(text: str) -> Column:
    """A text and what is left of it without one of its characters. Texts one edit apart have one of these in common."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_distinct(F.concat(F.array(text), shorter))


def orphan_reference_repair(t: Mapping[str, DataFrame]) -> DataFrame:
    """Tool ids that samples, alarms and runs use but the equipment table lacks, with the known ids one edit away.

    An edit inserts, deletes or replaces one character. Ids meet only where they share a shorter spelling, so not every orphan is compared
    with every known id. Orphans without such an id have one row with a null ``proposed_id``.
    """
    known = t["equipment_snapshot"].select(F.rtrim("equip_id").alias("proposed_id")).filter(F.col("proposed_id") != "").distinct()
    uses = [
        t["spc_sample"].select(F.col("exval_07").alias("orphan_id")),
        t["alarm_history"].select(F.col("frame_equip_id").alias("orphan_id")),
        t["wf_variable"].filter(F.col("name_") == "Tool").select(F.col("stringvalue_").alias("orphan_id")),
    ]
    used = reduce(DataFrame.unionByName, uses).groupBy(F.rtrim("orphan_id").alias("orphan_id")).agg(F.count(F.lit(1)).alias("row_count"))
    orphans = used.filter(F.col("orphan_id") != "").join(known, F.col("orphan_id") == F.col("proposed_id"), "left_anti")
    # Texts longer than any known id and one character have no candidate and aren't spelt out.
    longest = known.agg(F.max(F.length("proposed_id"))).scalar()
    short = orphans.filter(F.length("orphan_id") <= longest + 1).select("orphan_id", F.explode(_spellings("orphan_id")).alias("spelling"))
    pairs = short.join(known.select("proposed_id", F.explode(_spellings("proposed_id")).alias("spelling")), "spelling")
    pairs = pairs.filter(F.levenshtein("orphan_id", "proposed_id") == 1).select("orphan_id", "proposed_id").distinct()
    counts = pairs.groupBy("orphan_id").agg(F.count(F.lit(1)).alias("candidates"))
    found = orphans.join(counts, "orphan_id", "left").join(pairs, "orphan_id", "left")
    return found.select("orphan_id", "proposed_id", F.coalesce("candidates", F.lit(0)).alias("candidates"), "row_count")
