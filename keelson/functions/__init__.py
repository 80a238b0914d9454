"""Column expressions shared by the jobs (all JVM-side, no Python UDFs)."""

from keelson.functions.parsing import (
    DECIMAL_TEXT_PATTERN,
    ORDER_TIMESTAMP_PATTERN,
    WEEKDAY_NAMES_PT,
    casefold_key,
    iso_weekday,
    lower_key,
    normalize_channel,
    parse_decimal_text,
    parse_order_timestamp,
    strip_ws,
    weekday_name,
)

__all__ = [
    "DECIMAL_TEXT_PATTERN",
    "ORDER_TIMESTAMP_PATTERN",
    "WEEKDAY_NAMES_PT",
    "casefold_key",
    "iso_weekday",
    "lower_key",
    "normalize_channel",
    "parse_decimal_text",
    "parse_order_timestamp",
    "strip_ws",
    "weekday_name",
]
