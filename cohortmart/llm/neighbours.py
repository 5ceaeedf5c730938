"""Each row beside the next one in a fixed order, for tables that no task can sort alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task orders at a time.
RUN = 2_000


def with_next(rows: DataFrame, columns: list[str], id_col: str = "doc_id") -> DataFrame:
    """Adds `next_<column>` for each of `columns`: its value in the row with the next smaller id; the last row gets the first one's.

    `id_col` holds whole numbers, none NULL. Rows that repeat an id follow each other in the order of `columns`.

    Rows are dealt into runs of neighbouring ids, each ordered by one task; the first row of every run is looked up for the run before
    it. So rows are shuffled once, whatever they hold.
    """
    n = max(1, rows.count() // RUN)
    cuts = sorted({int(c) for c in rows.approxQuantile(id_col, [i / n for i in range(1, n)], 0.1 / n)}) if n > 1 else []
    dealt = rows.withColumn("_run", _cuts_below(F.col(id_col), cuts))
    tops = dealt.groupBy("_run").agg(F.max(id_col).alias("top"))
    down, all_runs = Window.orderBy(F.desc("_run")), Window.partitionBy()  # one short row for each run
    tops = tops.select("_run", F.coalesce(F.lead("top").over(down), F.max("top").over(all_runs)).alias("_top"))
    value = F.struct(*[F.col(c).alias(f"next_{c}") for c in columns])
    first = rows.join(F.broadcast(tops), F.col(id_col) == F.col("_top")).groupBy("_run").agg(F.min(value).alias("_first"))
    order = Window.partitionBy("_run").orderBy(F.desc(id_col), *columns)
    inside = dealt.withColumn("_next", F.lead(value).over(order))
    return inside.join(first, "_run").withColumn("_next", F.coalesce("_next", "_first")).select(*rows.columns, "_next.*")


def _cuts_below(value: Column, cuts: list[int]) -> Column:
    """How many of the sorted cuts are smaller than a value, by halving the range that is left."""
    array = F.array(*[F.lit(c) for c in cuts]).cast("array<bigint>")
    start = F.struct(F.lit(0).alias("low"), F.lit(len(cuts)).alias("high"))

    def halve(range_: Column, _: Column) -> Column:
        low, high = range_["low"], range_["high"]
        middle = F.floor((low + high) / 2).cast("int")
        below = F.get(array, middle) < value
        return F.when(low >= high, range_).when(below, F.struct((middle + 1).alias("low"), high.alias("high"))).otherwise(
            F.struct(low.alias("low"), middle.alias("high")))

    return F.aggregate(F.sequence(F.lit(0), F.lit(len(cuts).bit_length())), start, halve, lambda range_: range_["low"])
