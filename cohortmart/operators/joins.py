"""Joins against lookup tables whose size is checked before they are broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A lookup side is broadcast only up to this many rows; beyond it Spark plans a shuffle join.
BROADCAST_MAX_ROWS = 100_000


def lookup_join(facts: DataFrame, lookup: DataFrame, on: Column, how: str = "left",
                max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a large fact side to a small lookup side.

    The lookup is counted first (a cheap job over a small table). When it holds at
    most `max_rows` rows it is broadcast, so the fact side is never shuffled, which
    also avoids a low-cardinality shuffle key (category, month) that would put a
    third of all lines into one task. A larger lookup falls back to a plain join
    that Spark plans from statistics, with adaptive skew handling.
    """
    small = lookup.count() <= max_rows
    side = F.broadcast(lookup) if small else lookup
    return facts.join(side, on, how)
