"""Text cleaning as the staging layer applies it.

Only the space character U+0020 is trimmed; tabs and line breaks are data.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coupon statuses as typed at the source, lower-cased, and the status each means.
USED_WORDS = ["used", "yes", "y"]
CLICKED_WORDS = ["clicked"]
NOT_USED_WORDS = ["not used", "no", "n"]

# English three-letter month abbreviations, in calendar order.
MONTH_ABBREVIATIONS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]



def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 only.

    That is what trim without a list of characters does; with one, Spark looks up every character of the text.
    """
    return F.trim(c)


def clean_text(c: Column) -> Column:
    """Trim spaces, then turn '' into NULL; NULL stays NULL."""
    return F.nullif(trim_spaces(c), F.lit(""))


def title_case(c: Column) -> Column:
    """Upper-case the first character of every run of letters and digits, lower-case the rest.

    Other characters stay as they are, so 'non-BINARY' becomes 'Non-Binary' and
    'n/a' becomes 'N/A'. NULL stays NULL and '' stays ''.
    """
    runs = F.regexp_extract_all(c, F.lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"), 0)
    cased = F.transform(runs, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30))))
    return F.when(c.isNotNull(), F.array_join(cased, ""))


def coupon_status(c: Column) -> Column:
    """Normalise a coupon status ignoring case and padding; unknown values are only trimmed."""
    meanings = [(USED_WORDS, "Used"), (CLICKED_WORDS, "Clicked"), (NOT_USED_WORDS, "Not Used")]
    known = F.create_map(*[F.lit(x) for words, status in meanings for word in words for x in (word, status)])
    t = trim_spaces(c)
    return F.coalesce(F.try_element_at(known, F.lower(t)), t)


def month_number(c: Column) -> Column:
    """1-12 for a three-letter month name in any case and padding, else NULL."""
    months = F.create_map(*[x for i, m in enumerate(MONTH_ABBREVIATIONS, 1) for x in (F.lit(m), F.lit(i))])
    return F.try_element_at(months, F.upper(trim_spaces(c))).cast("int")
