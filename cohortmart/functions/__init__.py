"""Column expressions shared by the jobs: cleaning, dates and exact money."""

from cohortmart.functions.text import clean_text, coupon_status, month_number, title_case, trim_spaces
from cohortmart.functions.dates import month_label, month_start, parse_mdy_date, year_month
from cohortmart.functions.money import exact_ratio, round_money, round_share

__all__ = [
    "clean_text", "coupon_status", "month_number", "title_case", "trim_spaces",
    "month_label", "month_start", "parse_mdy_date", "year_month",
    "exact_ratio", "round_money", "round_share",
]
