"""Column expressions shared by the operators (all JVM-side built-ins)."""

from haulage.functions.expressions import (
    age_bucket,
    as_of_literal,
    as_of_tag,
    broadcast_if_bounded,
    calendar_days,
    div_half_up,
    fiscal_year,
    is_active,
    month_start,
    parse_plain_decimal,
    parse_whole_number,
    pincode_key,
    round_half_up,
    unreadable_text,
    zero_if_null,
)

__all__ = [
    "age_bucket",
    "as_of_literal",
    "as_of_tag",
    "broadcast_if_bounded",
    "calendar_days",
    "div_half_up",
    "fiscal_year",
    "is_active",
    "month_start",
    "parse_plain_decimal",
    "parse_whole_number",
    "pincode_key",
    "round_half_up",
    "unreadable_text",
    "zero_if_null",
]
