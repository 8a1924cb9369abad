"""Classification, recoding and flag expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from waferline.config import AUTO_TOOL_LABEL, DISPOSITION_MARKER


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_disposition(template: Column | str) -> Column:
    """'LOTDISPO' first occurs past position 1 of the template name (at position 1 it does not count)."""
    return F.locate(DISPOSITION_MARKER, _col(template)) > 1


def instance_type(level: Column | str, template: Column | str, *, with_disposition: bool = True) -> Column:
    """RDA when the run has an impact level, else DISPO for disposition templates, else SPACE."""
    expr = F.when(_col(level).isNotNull(), F.lit("RDA"))
    if with_disposition:
        expr = expr.when(is_disposition(template), F.lit("DISPO"))
    return expr.otherwise(F.lit("SPACE"))


def instance_subtype(level: Column | str, template: Column | str) -> Column:
    """First match of DISPO, FD, QTIME, SPACE_Chronic (level 'H'), else SPACE.

    LIKE is case-sensitive and ``_`` matches any one character, so 'F10DFXFDXObservation' is FD.
    """
    t = _col(template)
    return (
        F.when(is_disposition(t), F.lit("DISPO"))
        .when(t.like("%_FD_%"), F.lit("FD"))
        .when(t.like("%_QT_%"), F.lit("QTIME"))
        .when(_col(level) == "H", F.lit("SPACE_Chronic"))
        .otherwise(F.lit("SPACE"))
    )


def recode_state(state: Column | str) -> Column:
    """Short names for the two downtime states; other states right-trimmed."""
    s = F.rtrim(_col(state))
    return (
        F.when(s == "UNSCHEDULED_DOWNTIME", F.lit("UNSCHED_DOWN"))
        .when(s == "SCHEDULED_DOWNTIME", F.lit("SCHED_DOWN"))
        .otherwise(s)
    )


def resolve_actor(worker: Column | str, emp_no: Column | str) -> Column:
    """Who changed a tool's state.

    The worker's username counts only when the worker record matches the employee number. Without a
    username: the automatic-tool label for employee 0, else the number as text. An empty username
    gives the number; any other username is right-trimmed.
    """
    w, e = _col(worker), _col(emp_no)
    username = F.when(w.isNotNull() & (w["worker_no"] == e), w["username"])
    number = e.cast("string")
    return (
        F.when(username.isNull(), F.when(e == 0, F.lit(AUTO_TOOL_LABEL)).otherwise(number))
        .when(username == "", number)
        .otherwise(F.rtrim(username))
    )


def flag(value: Column | str) -> Column:
    """1.00 for the text 'true' exactly; 0.00 for anything else, NULL included."""
    return F.when(_col(value) == "true", F.lit(1)).otherwise(F.lit(0)).cast("decimal(3,2)")
