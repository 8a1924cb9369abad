"""Report parameters and site constants."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# Site constants of the quality reports.
OBSERVATION_TEMPLATE = "F10%_Observation%"  # observation workflow templates (LIKE, _ is a wildcard)
INVESTIGATION_TEMPLATE = "%Investigation_Modules%"  # child investigation templates
DIFFUSION_TEMPLATE = "%DF%"  # diffusion observation templates in the combined report
COMBINED_RECENT_STATUSES = ("P", "C", "A")  # recent statuses kept by the combined report
COMPLETED_STATUS = "C"
TEST_PRODUCT_FAMILY = "ECAP"  # product family of test runs, dropped from the reports
DISPOSITION_MARKER = "LOTDISPO"  # lot-disposition templates
MAIN_FACILITY_OID = "5F1A2B3C4D5E6F70"  # object id of the main site's facility
DIFFUSION_AREA = "%DIFFUSION%"  # equipment area pattern of the equipment report
ACTIVE_STATUS = "ACTIVE"
# Support-equipment types left out of the equipment report.
EXCLUDED_EQUIPMENT_TYPES = ("SCRUBBER", "PUMP", "CHILLER", "LSC", "TAP TEST", "TRAINING", "LOADPORT", "LOADPORTNNC")
EXCLUDED_EQUIPMENT_PREFIXES = ("FOUP%", "Z%")
STATE_CLOCK_OFFSET_HOURS = 8  # the equipment clock runs 8 hours ahead of the report clock
ALARM_AREA = "F10%DIFF%"  # diffusion alarm areas
ALARM_LEVEL = "1"
# Alarm codes of the tool-alarm report and their categories, in code order.
ALARM_CATEGORIES = (
    ("IS012-1", "LOT FAILED TO START"),
    ("IS012-2", "WAFER ALARM"),
    ("IS012-3", "UNKNOWN"),
)
AUTO_TOOL_LABEL = "* AUTO TOOL *"  # who changed a tool's state when employee 0 did it


@dataclass(frozen=True)
class ReportConfig:
    """Parameters shared by the reports.

    ``as_of`` is the report clock (site wall-clock time, no zone). The recent report keeps runs
    updated since midnight ``lookback_days`` before it; the alarm report reads the hour before it.
    """

    as_of: dt.datetime = field(default_factory=lambda: dt.datetime.now(dt.UTC).replace(tzinfo=None))
    lookback_days: int = 56
    alarm_hours: int = 1
    facility_oid: str = MAIN_FACILITY_OID
    stale_days: int = 14

    @property
    def cutoff(self) -> dt.datetime:
        """Midnight of ``as_of``'s date minus the lookback."""
        day = self.as_of.date() - dt.timedelta(days=self.lookback_days)
        return dt.datetime.combine(day, dt.time())

    def with_as_of(self, as_of: dt.datetime | str) -> "ReportConfig":
        return replace(self, as_of=parse_timestamp(as_of))


def parse_timestamp(value: dt.datetime | dt.date | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time())
    return dt.datetime.fromisoformat(str(value)).replace(tzinfo=None)
