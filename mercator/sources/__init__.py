"""Sources: the stored tables, delivered trade text and stored reports."""

from mercator.sources.report_text import parse_report_lines, scan_report_tsv
from mercator.sources.tables import (
    TRADE_LINES_SCHEMA,
    read_table,
    report_lines,
    report_requests,
    table_path,
    trade_files,
    trade_lines,
)
from mercator.sources.trade_text import parse_trade_lines, scan_trade_text

__all__ = [
    "TRADE_LINES_SCHEMA",
    "parse_report_lines",
    "parse_trade_lines",
    "read_table",
    "report_lines",
    "report_requests",
    "scan_report_tsv",
    "scan_trade_text",
    "table_path",
    "trade_files",
    "trade_lines",
]
