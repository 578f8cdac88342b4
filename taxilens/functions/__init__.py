"""Column expressions built from Spark's own functions (no Python UDFs)."""

from taxilens.functions.calendar import (
    day_of_month,
    day_of_year,
    days_since,
    fixed_bucket,
    hour_of_day,
    month_number,
    weekday_name,
    year_number,
)
from taxilens.functions.numeric import safe_ratio
from taxilens.functions.pairs import sorted_pair

__all__ = [
    "day_of_month",
    "day_of_year",
    "days_since",
    "fixed_bucket",
    "hour_of_day",
    "month_number",
    "safe_ratio",
    "sorted_pair",
    "weekday_name",
    "year_number",
]
