"""Structured Streaming jobs over delivered trade files."""

from mercator.streaming.deliveries import (
    ArrivalDayStream,
    CountryCountStream,
    FlowCountStream,
    MinMaxStream,
    QuarantineStream,
    TradeBalanceStream,
    YearCountStream,
    delivered_lines,
)

__all__ = [
    "ArrivalDayStream",
    "CountryCountStream",
    "FlowCountStream",
    "MinMaxStream",
    "QuarantineStream",
    "TradeBalanceStream",
    "YearCountStream",
    "delivered_lines",
]
