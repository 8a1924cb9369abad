"""Reference SQL for the reports, for DuckDB over the source tables registered as views.

Each query that can state its result in plain SQL has a file ``<name>.sql`` beside its plan module; tests run it on
the same export and compare the rows with the Spark plan. Placeholders are filled from the report
parameters; a placeholder ``${sql_<name>}`` takes the whole SQL of report ``<name>``, so the combined
reports are stated over the SQL of the reports they merge.
"""

from __future__ import annotations

import datetime as dt
import os
import re
from string import Template

from waferline.config import ReportConfig

SQL_DIR = os.path.dirname(__file__)


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def reference_sql(name: str, cfg: ReportConfig) -> str:
    """The reference SQL of ``name`` with the parameters of ``cfg`` filled in."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    fmt = "%Y-%m-%d %H:%M:%S.%f"
    values = {
        "as_of": cfg.as_of.strftime(fmt),
        "cutoff": cfg.cutoff.strftime(fmt),
        "alarm_from": (cfg.as_of - dt.timedelta(hours=cfg.alarm_hours)).strftime(fmt),
        "state_clock": (cfg.as_of + dt.timedelta(hours=8)).strftime(fmt),
        "stale_before": (cfg.as_of - dt.timedelta(days=cfg.stale_days)).strftime(fmt),
        "facility": cfg.facility_oid,
    }
    for other in set(re.findall(r"\$\{sql_(\w+)\}", text)):
        values[f"sql_{other}"] = reference_sql(other, cfg)
    return Template(text).substitute(values)
