"""Dates: parsing month/day/year text and monthly bucketing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Untrimmed text that is exactly m/d/yyyy, one or two digits for month and day.
MDY_SHAPE = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def parse_mdy_date(c: Column) -> Column:
    """Date of text shaped m/d/yyyy (zero padding allowed), else NULL.

    The shape is tested on the untrimmed text, so ' 3/7/2019', '2019-03-07' and
    '3/7/19' give NULL. A well-shaped impossible date such as 2/30/2019 raises,
    whatever the session's ANSI setting.
    """
    month, day, year = [F.substring_index(F.substring_index(c, "/", i), "/", -1) for i in (1, 2, 3)]
    parsed = F.make_date(year.cast("int"), month.cast("int"), day.cast("int"))
    failure = F.raise_error(F.concat(F.lit("invalid calendar date: "), c))
    return F.when(c.rlike(MDY_SHAPE), F.coalesce(parsed, failure.cast("date")))


def month_start(c: Column) -> Column:
    """First day of the month of a date; NULL stays NULL."""
    return F.trunc(c, "month")


def month_label(c: Column) -> Column:
    """'Jan 2019' style label of a date."""
    return F.date_format(c, "MMM yyyy")


def year_month(c: Column) -> Column:
    """'2019-01' style label of a date."""
    return F.date_format(c, "yyyy-MM")
