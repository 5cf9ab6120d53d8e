"""Column expressions shared by the operators (all JVM-side built-ins)."""

from clickmart.functions.columns import (
    BLANKS,
    MONEY,
    draw_key,
    money,
    money_sum,
    count_ratio,
    money_ratio,
    round_half_away,
    strip_blanks,
    unknown_if_blank,
    utc_date,
    utc_hour,
    utc_month_start,
    yyyymmdd,
)

__all__ = [
    "BLANKS",
    "MONEY",
    "draw_key",
    "money",
    "money_sum",
    "count_ratio",
    "money_ratio",
    "round_half_away",
    "strip_blanks",
    "unknown_if_blank",
    "utc_date",
    "utc_hour",
    "utc_month_start",
    "yyyymmdd",
]
