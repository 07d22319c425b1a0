"""Sources and sinks: stored tables, text observation files and text reports."""

from isotherm.sources.tables import (
    DELIVERIES,
    DELIVERY_LINES,
    OBS_LINES,
    PARTIAL_STORE,
    deliveries,
    delivery_lines,
    obs_lines,
    partial_store,
    read_table,
    table_path,
)
from isotherm.sources.text import (
    read_file_lines,
    read_lines,
    read_report,
    write_lines,
    write_reducer_layout,
    write_report,
)

__all__ = [
    "DELIVERIES",
    "DELIVERY_LINES",
    "OBS_LINES",
    "PARTIAL_STORE",
    "deliveries",
    "delivery_lines",
    "obs_lines",
    "partial_store",
    "read_file_lines",
    "read_lines",
    "read_report",
    "read_table",
    "table_path",
    "write_lines",
    "write_reducer_layout",
    "write_report",
]
