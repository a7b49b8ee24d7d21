"""Built-in column expressions used across the decoder and the queries."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with seconds, optional fraction, and 'Z' or a +HH:MM / -HH:MM offset.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"

EPOCH = "1970-01-01T00:00:00Z"


def to_datetime(value) -> datetime:
    """An aware UTC datetime from ISO text (with zone) or a datetime."""
    if not isinstance(value, datetime):
        value = datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def ts_lit(value) -> Column:
    """A timestamp literal from ISO text (with zone) or an aware datetime."""
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        value = value.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return F.lit(str(value)).cast("timestamp")


def iso_timestamp_ok(text: Column) -> Column:
    """True when text is a real ISO-8601 instant with Z or an offset.

    The regex comes first because Spark's own parser also accepts words such as 'yesterday'.
    """
    return text.rlike(ISO_TIMESTAMP) & F.try_to_timestamp(text).isNotNull()


def parse_timestamp(text: Column) -> Column:
    """Decode an image timestamp: UTC instant truncated to milliseconds; the epoch when absent.

    Text that is not ISO-8601 never reaches this point (it is quarantined), so anything else is
    treated as absent.
    """
    parsed = F.when(text.rlike(ISO_TIMESTAMP), F.try_to_timestamp(text))
    return F.coalesce(F.date_trunc("millisecond", parsed), ts_lit(EPOCH))


def to_long(text: Column) -> Column:
    return F.coalesce(text.try_cast("bigint"), F.lit(0).cast("bigint"))


def to_int(text: Column) -> Column:
    return F.coalesce(text.try_cast("int"), F.lit(0))


def zero_money(precision: int = 12) -> Column:
    return F.lit(0).cast(f"decimal({precision},2)")


def money(text: Column, precision: int = 12) -> Column:
    """Decimal text with two places; 0.00 when it does not parse."""
    return F.coalesce(text.try_cast(f"decimal({precision},2)"), zero_money(precision))


def pct(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator * 100, rounded half-to-even to 2 places; null when dividing by 0."""
    ratio = F.try_divide(numerator.cast("double") * F.lit(100.0), denominator.cast("double"))
    return F.bround(F.when(denominator != 0, ratio), 2).cast("double")


def readable_size(num_bytes: Column) -> Column:
    """Bytes as text with two decimals in the largest power-of-1024 unit not above it."""
    b = num_bytes.cast("double")
    units = [(4, "TiB"), (3, "GiB"), (2, "MiB"), (1, "KiB")]
    expr = F.format_string("%.2f B", b)
    for power, unit in reversed(units):
        expr = F.when(b >= F.lit(1024.0**power), F.format_string(f"%.2f {unit}", b / F.lit(1024.0**power))).otherwise(expr)
    return expr
