"""Spark-native reports on factory quality workflows, SPC samples, equipment and tool alarms.

Subpackages:

- ``sources``: table schemas, loading with declared schemas, curated loads and view publishing.
- ``functions``: column expressions (text parsing, time arithmetic, classification, flags).
- ``operators``: reusable DataFrame steps (greatest-value pivots, latest row per key, work-week
  range joins, outer reconciliation, aligned unions, ordered paths, sessions, graph components).
- ``plans``: the reports and analytic jobs, each a lazy DataFrame over the source tables.
- ``streaming``: Structured Streaming versions of the alarm and workflow-log jobs.
"""

from waferline.config import ReportConfig

__all__ = ["ReportConfig"]
