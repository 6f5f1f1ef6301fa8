"""Column expressions shared by the operators: report schema, unit conversion
and alert rendering."""

from roadsense.functions.columns import (
    ALERT_PREFIXES,
    MPH_PER_METRE_PER_SECOND,
    REPORT_COLUMNS,
    REPORT_SCHEMA,
    SEGMENT_METRES,
    render_section,
    render_speed,
    render_stop,
)

__all__ = [
    "ALERT_PREFIXES",
    "MPH_PER_METRE_PER_SECOND",
    "REPORT_COLUMNS",
    "REPORT_SCHEMA",
    "SEGMENT_METRES",
    "render_section",
    "render_speed",
    "render_stop",
]
