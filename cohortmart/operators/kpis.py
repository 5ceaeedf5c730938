"""The 14 KPIs over clean orders, plus the clean-order and first-purchase building blocks.

Every KPI rests on clean orders: orders whose lines carry at most one distinct
customer id. Per-customer work aggregates to one row per (customer, month)
before any join on customer id, so a wholesale account holding a large share of
all orders never becomes one oversized task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortmart.functions import exact_ratio, month_label, month_start, round_money, year_month

# Cohort offsets kept by the retention rates: months 0 to this horizon.
RETENTION_HORIZON = 6

# Half-year window of the month-one retention summary and its two group labels.
FIRST_HALF_START = "2019-01-01"
FIRST_HALF_END = "2019-06-30"
FIRST_HALF_LABEL = "First Half (Jan–Jun)"
SECOND_HALF_LABEL = "Second Half (Jul–Nov)"

# Order-count buckets: (sort key, label, lowest orders, highest orders); the last takes the rest.
ORDER_BUCKETS = [
    (1, "1 Order", 1, 1),
    (2, "2–3 Orders", 2, 3),
    (3, "4–5 Orders", 4, 5),
    (4, "6–10 Orders", 6, 10),
    (5, "11–20 Orders", 11, 20),
    (6, "21+ Orders", None, None),
]


def clean_orders(orders: DataFrame) -> DataFrame:
    """Orders that are not flagged as carrying several customer ids."""
    return orders.filter(~F.col("is_customer_id_conflicted"))


def first_purchase(orders: DataFrame) -> DataFrame:
    """Earliest clean order date per customer (NULL customer included) and its month."""
    return (clean_orders(orders).groupBy("customer_id")
            .agg(F.min("transaction_date").alias("first_purchase_date"))
            .withColumn("cohort_month", month_start(F.col("first_purchase_date"))))


def _customer_months(orders: DataFrame) -> DataFrame:
    """Clean orders of known customers rolled up to one row per (customer, order month)."""
    return (clean_orders(orders).filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id", month_start(F.col("transaction_date")).alias("month_start_date"))
            .agg(F.count("transaction_id").alias("orders"),
                 F.sum("order_revenue").alias("revenue"),
                 F.count("order_revenue").alias("revenue_values")))


def _customer_months_with_cohort(orders: DataFrame) -> DataFrame:
    """Customer-month rows with the customer's first clean month as cohort.

    The minimum runs as a window over customer-month rows, at most one row per
    calendar month per customer, so even the largest customer is a small
    window partition; it replaces a second aggregation of all orders and a join.
    """
    first_month = F.min("month_start_date").over(Window.partitionBy("customer_id"))
    return _customer_months(orders).withColumn("cohort_month", first_month)


def monthly_revenue_new_vs_existing(orders: DataFrame) -> DataFrame:
    """Per month and New/Existing: distinct customers, orders, revenue and mean order value.

    An order is New when it falls in its customer's first purchase month; a NULL
    date makes it Existing under a NULL month.
    """
    cm = _customer_months_with_cohort(orders)
    is_new = F.col("month_start_date") == F.col("cohort_month")
    typed = cm.withColumn("customer_type", F.when(is_new, "New").otherwise("Existing"))
    agg = (typed.groupBy("month_start_date", "customer_type")
           .agg(F.count("*").alias("customers"),
                F.sum("orders").cast("bigint").alias("orders"),
                F.sum("revenue").alias("_revenue"),
                F.sum("revenue_values").alias("_n")))
    return agg.select(
        "month_start_date",
        month_label(F.col("month_start_date")).alias("month_label_en"),
        year_month(F.col("month_start_date")).alias("year_month"),
        "customer_type", "customers", "orders",
        round_money(F.col("_revenue")).alias("revenue"),
        exact_ratio(F.col("_revenue"), F.col("_n"), 2).alias("avg_order_value"),
    ).orderBy(F.asc_nulls_last("month_start_date"), F.asc_nulls_last("customer_type"))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Distinct active customers per first-purchase cohort and calendar-month offset."""
    joined = _customer_months_with_cohort(orders)
    m, c = F.col("month_start_date"), F.col("cohort_month")
    index = (F.lit(12) * (F.year(m) - F.year(c)) + (F.month(m) - F.month(c))).cast("int")
    return (joined.groupBy("cohort_month", index.alias("month_index"))
            .agg(F.count("*").alias("active_customers"))
            .orderBy(F.asc_nulls_last("cohort_month"), F.asc_nulls_last("month_index")))


def cohort_retention_rates(retention: DataFrame, horizon: int = RETENTION_HORIZON) -> DataFrame:
    """Offsets 0..horizon with the cohort size (offset-0 count) and retention in percent."""
    kept = retention.filter(F.col("month_index").between(0, horizon))
    sizes = kept.filter(F.col("month_index") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_customers"))
    return (kept.join(sizes, "cohort_month")
            .select("cohort_month", "month_index", "active_customers", "cohort_customers",
                    exact_ratio(F.col("active_customers"), F.col("cohort_customers"), 2, scale_by=100)
                    .alias("retention_pct"))
            .orderBy(F.asc_nulls_last("cohort_month"), F.asc_nulls_last("month_index")))


def exec_kpis(orders: DataFrame) -> DataFrame:
    """One row: distinct orders, distinct customers, revenue and mean order value of clean orders."""
    clean = clean_orders(orders)
    # Transaction ids are unique in the order table, so counting them is a distinct count.
    return clean.agg(
        F.count("transaction_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        round_money(F.sum("order_revenue")).alias("total_revenue"),
        exact_ratio(F.sum("order_revenue"), F.count("order_revenue"), 2).alias("avg_order_value"),
    )


def month1_retention_trend(rates: DataFrame) -> DataFrame:
    """Offset-1 retention per cohort, labelled like 'Jan 2019'."""
    return (rates.filter(F.col("month_index") == 1)
            .select("cohort_month", month_label(F.col("cohort_month")).alias("cohort_month_label"),
                    "retention_pct")
            .orderBy(F.asc_nulls_last("cohort_month")))


def monthly_marketing_efficiency(orders: DataFrame, marketing_daily: DataFrame) -> DataFrame:
    """Monthly clean revenue left-joined to monthly spend, with the return on ad spend.

    Both sides are aggregated to months before the join, so the join is tiny.
    """
    revenue = (clean_orders(orders)
               .groupBy(month_start(F.col("transaction_date")).alias("month_start_date"))
               .agg(round_money(F.sum("order_revenue")).alias("revenue")))
    spend = (marketing_daily
             .groupBy(month_start(F.col("spend_date")).alias("month_start_date"))
             .agg(round_money(F.sum("spend")).alias("marketing_spend")))
    return (revenue.join(spend, "month_start_date", "left")
            .select("month_start_date", month_label(F.col("month_start_date")).alias("month_label_en"),
                    "revenue", "marketing_spend",
                    exact_ratio(F.col("revenue"), F.col("marketing_spend"), 2).alias("roas"))
            .orderBy(F.asc_nulls_last("month_start_date")))


def marketing_summary(efficiency: DataFrame) -> DataFrame:
    """One row: revenue and spend totals over the efficiency months and their ratio."""
    return (efficiency.agg(F.sum("revenue").alias("_r"), F.sum("marketing_spend").alias("_s"))
            .select(round_money(F.col("_r")).alias("total_revenue"),
                    round_money(F.col("_s")).alias("total_marketing_spend"),
                    exact_ratio(F.col("_r"), F.col("_s"), 2).alias("overall_roas")))


def month1_retention_summary(trend: DataFrame, start: str = FIRST_HALF_START, end: str = FIRST_HALF_END,
                             inside_label: str = FIRST_HALF_LABEL,
                             outside_label: str = SECOND_HALF_LABEL) -> DataFrame:
    """Unweighted mean of rounded month-one retention inside the window and outside it."""
    inside = F.col("cohort_month").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    group = F.when(inside, F.lit(inside_label)).otherwise(F.lit(outside_label))
    return (trend.groupBy(group.alias("period_group"))
            .agg(exact_ratio(F.sum("retention_pct"), F.count("retention_pct"), 2)
                 .alias("avg_month1_retention")))


def customer_lifetime_stats(orders: DataFrame) -> DataFrame:
    """Per customer (NULL customer included): clean orders and lifetime revenue."""
    return (clean_orders(orders).groupBy("customer_id")
            .agg(F.count("transaction_id").alias("total_orders"),
                 round_money(F.sum("order_revenue")).alias("lifetime_revenue")))


def repeat_revenue_split(lifetime: DataFrame) -> DataFrame:
    """Revenue of one-time buyers (exactly one order) against everyone else."""
    kind = F.when(F.col("total_orders") == 1, "One-Time Buyers").otherwise("Repeat Buyers")
    return (lifetime.groupBy(kind.alias("customer_type"))
            .agg(round_money(F.sum("lifetime_revenue")).alias("revenue")))


def _bucket_sort(buckets) -> F.Column:
    expr = None
    for sort_key, _label, low, high in buckets:
        if low is None:
            return expr.otherwise(F.lit(sort_key)) if expr is not None else F.lit(sort_key)
        cond = F.col("total_orders").between(low, high)
        expr = F.when(cond, F.lit(sort_key)) if expr is None else expr.when(cond, F.lit(sort_key))
    return expr


def customer_order_buckets(lifetime: DataFrame, buckets=None) -> DataFrame:
    """Customers and revenue by order-count bucket, with shares of both totals.

    The shares need grand totals over the at most six bucket rows, so a window
    over all of them is one tiny partition whatever the input size.
    """
    buckets = buckets or ORDER_BUCKETS
    labels = F.create_map(*[x for b in buckets for x in (F.lit(b[0]), F.lit(b[1]))])
    per_bucket = (lifetime.groupBy(_bucket_sort(buckets).alias("bucket_sort"))
                  .agg(F.count("*").alias("customer_count"),
                       round_money(F.sum("lifetime_revenue")).alias("revenue")))
    everything = Window.partitionBy()
    totals = (per_bucket.withColumn("_all_customers", F.sum("customer_count").over(everything))
              .withColumn("_all_revenue", F.sum("revenue").over(everything)))
    return (totals
            .select(F.col("bucket_sort").cast("int").alias("bucket_sort"),
                    labels[F.col("bucket_sort")].alias("order_bucket"),
                    "customer_count", "revenue",
                    exact_ratio(F.col("customer_count"), F.col("_all_customers"), 4).alias("pct_customers"),
                    exact_ratio(F.col("revenue"), F.col("_all_revenue"), 4).alias("pct_revenue"))
            .orderBy("bucket_sort"))


def customer_repeat_summary(lifetime: DataFrame) -> DataFrame:
    """One row: customers, one-time customers, repeat customers and the repeat share."""
    one = F.sum(F.when(F.col("total_orders") == 1, 1).otherwise(0)).cast("bigint")
    repeat = F.sum(F.when(F.col("total_orders") > 1, 1).otherwise(0)).cast("bigint")
    return (lifetime.agg(F.count("*").alias("total_customers"), one.alias("one_time_customers"),
                         repeat.alias("repeat_customers"))
            .withColumn("pct_repeat_customers",
                        exact_ratio(F.col("repeat_customers"), F.col("total_customers"), 4)))


def repeat_revenue_summary(lifetime: DataFrame) -> DataFrame:
    """One row: share of lifetime revenue from customers with more than one order."""
    repeat = F.sum(F.when(F.col("total_orders") > 1, F.col("lifetime_revenue")).otherwise(F.lit(0)))
    return lifetime.agg(exact_ratio(repeat, F.sum("lifetime_revenue"), 4).alias("pct_revenue_repeat"))


def customer_avg_orders(lifetime: DataFrame) -> DataFrame:
    """One row: mean clean orders per customer, NULL customer included."""
    return lifetime.agg(exact_ratio(F.sum("total_orders"), F.count("*"), 2).alias("avg_orders_per_customer"))
