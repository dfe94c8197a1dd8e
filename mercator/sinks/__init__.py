"""Sinks: tab-separated text reports."""

from mercator.sinks.text_reports import (
    minmax_label,
    text_of,
    tsv_line,
    write_lines,
    write_minmax_report,
    write_report_tsv,
)

__all__ = [
    "minmax_label",
    "text_of",
    "tsv_line",
    "write_lines",
    "write_minmax_report",
    "write_report_tsv",
]
