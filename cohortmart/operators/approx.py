"""Approximate KPIs for frequent refresh over very long histories.

Distinct customers and orders are estimated with HyperLogLog++ sketches
(`approx_count_distinct`): each task builds a small sketch per group and only
sketches cross the shuffle, so no customer id is shuffled for de-duplication.
The relative standard error is set to 1%, so large counts stay well inside
5%. A sketch of a handful of ids can still be off by one, which is more than
5% of a small count, so groups whose estimate is below `EXACT_BELOW` are
recounted exactly; those groups are small by definition, so the recount is
cheap. Group sets (months, cohorts, offsets) are always exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortmart.functions import month_start
from cohortmart.operators.kpis import RETENTION_HORIZON, clean_orders

RELATIVE_SD = 0.01
EXACT_BELOW = 10_000
SMALL_GROUPS_BROADCAST_MAX = 100_000


def hybrid_distinct(df: DataFrame, groups, column: str, alias: str, rsd: float = RELATIVE_SD,
                    exact_below: int = EXACT_BELOW) -> DataFrame:
    """Per group of `groups`: sketched distinct count of `column`, exact where the estimate is small."""
    groups = list(groups)
    sketched = df.groupBy(*groups).agg(F.approx_count_distinct(column, rsd).alias("_est"))
    small = sketched.filter(F.col("_est") < exact_below).select(*groups)
    if small.count() <= SMALL_GROUPS_BROADCAST_MAX:
        small = F.broadcast(small)
    on = [df[g].eqNullSafe(small[g]) for g in groups]
    cond = on[0]
    for c in on[1:]:
        cond = cond & c
    exact = (df.join(small, cond, "left_semi").groupBy(*groups)
             .agg(F.count_distinct(column).alias("_exact")))
    joined = sketched.join(exact, [sketched[g].eqNullSafe(exact[g]) for g in groups], "left")
    return joined.select(*[sketched[g] for g in groups],
                         F.coalesce(F.col("_exact"), F.col("_est")).cast("double").alias(alias))


def approx_monthly_active_customers(orders: DataFrame, rsd: float = RELATIVE_SD) -> DataFrame:
    """Estimated distinct customers with a clean order per month (NULL dates form a NULL month)."""
    known = (clean_orders(orders).filter(F.col("customer_id").isNotNull())
             .select(month_start(F.col("transaction_date")).alias("month_start_date"), "customer_id"))
    return (hybrid_distinct(known, ["month_start_date"], "customer_id", "active_customers", rsd)
            .orderBy(F.asc_nulls_last("month_start_date")))


def approx_exec_kpis(orders: DataFrame, rsd: float = RELATIVE_SD, exact_below: int = EXACT_BELOW) -> DataFrame:
    """One row as the headline KPIs, with sketched distinct counts and exact revenue as doubles.

    One small job reads the two estimates; a count estimated below
    `exact_below` is then counted exactly in the same final pass.
    """
    clean = clean_orders(orders)
    est = clean.agg(F.approx_count_distinct("transaction_id", rsd).alias("o"),
                    F.approx_count_distinct("customer_id", rsd).alias("c")).first()

    def count(column, estimate):
        if estimate < exact_below:
            return F.count_distinct(column)
        return F.approx_count_distinct(column, rsd)

    return clean.agg(
        count("transaction_id", est["o"]).cast("double").alias("total_orders"),
        count("customer_id", est["c"]).cast("double").alias("unique_customers"),
        F.round(F.sum("order_revenue"), 2).cast("double").alias("total_revenue"),
        F.round(F.try_divide(F.sum("order_revenue"), F.count("order_revenue")), 2).cast("double")
        .alias("avg_order_value"),
    )


def approx_cohort_retention(orders: DataFrame, horizon: int = RETENTION_HORIZON, rsd: float = RELATIVE_SD) -> DataFrame:
    """Cohort retention for offsets 0..horizon with sketched active and cohort counts.

    Cohorts come from each customer's exact first clean month (a min over that
    customer's order months, computed on month-level rows so a hot customer is
    a handful of rows). Active customers per (cohort, offset) are then sketched.
    """
    months = (clean_orders(orders).filter(F.col("customer_id").isNotNull())
              .groupBy("customer_id", month_start(F.col("transaction_date")).alias("m"))
              .agg(F.count("*").alias("_n")))
    cohort = F.min("m").over(Window.partitionBy("customer_id"))
    m, c = F.col("m"), F.col("cohort_month")
    index = (F.lit(12) * (F.year(m) - F.year(c)) + (F.month(m) - F.month(c))).cast("int")
    indexed = (months.withColumn("cohort_month", cohort).withColumn("month_index", index)
               .filter(F.col("month_index").between(0, horizon))
               .select("cohort_month", "month_index", "customer_id").checkpoint())  # read several times below
    active = hybrid_distinct(indexed, ["cohort_month", "month_index"], "customer_id", "active_customers", rsd)
    sizes = active.filter(F.col("month_index") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_customers"))
    return (active.join(sizes, "cohort_month")
            .withColumn("retention_pct", F.lit(100.0) * F.col("active_customers") / F.col("cohort_customers"))
            .orderBy("cohort_month", "month_index"))
