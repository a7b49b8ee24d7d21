"""Column expressions shared by the operators: JSON field conversion, time helpers, ratios and
formatting. All are built-in Spark expressions, so they stay inside whole-stage code generation."""

from tidemark.functions.columns import (
    EPOCH,
    iso_timestamp_ok,
    money,
    parse_timestamp,
    pct,
    readable_size,
    to_datetime,
    to_int,
    to_long,
    ts_lit,
    zero_money,
)

__all__ = [
    "EPOCH",
    "iso_timestamp_ok",
    "money",
    "parse_timestamp",
    "pct",
    "readable_size",
    "to_datetime",
    "to_int",
    "to_long",
    "ts_lit",
    "zero_money",
]
