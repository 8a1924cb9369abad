"""Publishing the reports as named views that stack on each other.

Level 0 are the source tables, published under their own names. Level 1 are the recent and
historic reports and the equipment status, level 2 the frame-tool workstations, the combined
report and the union, level 3 the workstation alarm map over the combined report. Each view is
defined over the views below it (``spark.table``), so Catalyst sees one plan through all levels;
publishing replaces any earlier definition of the same name.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from waferline.config import ReportConfig
from waferline.plans import alarms as A
from waferline.plans import equipment as E
from waferline.plans import observations as O
from waferline.sources.schemas import TABLE_NAMES
from waferline.sources.tables import catalog_tables, publish_view

REPORT_VIEWS = (
    "recent_observations", "historic_review", "equipment_status", "tool_workstations", "combined_report",
    "observation_union", "workstation_alarm_map", "tool_alarms",
)


def publish_report_views(
    spark: SparkSession, t: Mapping[str, DataFrame], cfg: ReportConfig, prefix: str = ""
) -> dict[str, str]:
    """Register sources and reports as temp views; returns report name to view name."""
    for name in TABLE_NAMES:
        publish_view(t[name], prefix + name)
    src = catalog_tables(spark, TABLE_NAMES, prefix)
    names = {r: prefix + r for r in REPORT_VIEWS}
    publish_view(O.recent_observations(src, cfg), names["recent_observations"])
    publish_view(O.historic_review(src, cfg), names["historic_review"])
    publish_view(E.equipment_status(src, cfg), names["equipment_status"])
    publish_view(A.tool_alarms(src, cfg), names["tool_alarms"])
    publish_view(E.tool_workstations(spark.table(names["equipment_status"])), names["tool_workstations"])
    recent, historic = spark.table(names["recent_observations"]), spark.table(names["historic_review"])
    publish_view(O.combined_report(recent, historic, spark.table(names["tool_workstations"])), names["combined_report"])
    publish_view(O.observation_union(recent, historic), names["observation_union"])
    publish_view(A.workstation_alarm_map(spark.table(names["combined_report"]), src), names["workstation_alarm_map"])
    return names
