"""Column expressions shared by every job: parameter lookups, money, calendar, keys."""

from cartwheel.functions.calendar import (
    day_of_micros,
    format_day,
    iso_week,
    iso_year,
    local_day_of_micros,
    month_start,
    parse_day,
    week_end,
    week_start,
)
from cartwheel.functions.categories import normalize_category, valid_line
from cartwheel.functions.keys import order_key
from cartwheel.functions.money import MONEY, money, pct, round_money, safe_mean
from cartwheel.functions.params import page_path, param_first, param_int, param_string

__all__ = [
    "MONEY",
    "day_of_micros",
    "format_day",
    "iso_week",
    "iso_year",
    "local_day_of_micros",
    "money",
    "month_start",
    "normalize_category",
    "order_key",
    "page_path",
    "param_first",
    "param_int",
    "param_string",
    "parse_day",
    "pct",
    "round_money",
    "safe_mean",
    "valid_line",
    "week_end",
    "week_start",
]
