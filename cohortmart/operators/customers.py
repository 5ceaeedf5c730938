"""Customer analyses over the order table: repeat timing, RFM scores, the revenue bridge and reactivation.

All rest on clean orders of known customers. Orders are reduced to one row per customer and day or month before anything
is done per customer, so an account with a tenth of all orders is as small as the calendar.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortmart.functions import month_start, round_money
from cohortmart.operators.kpis import clean_orders, customer_lifetime_stats

SCORES = 5


def _dated_orders(orders: DataFrame) -> DataFrame:
    return clean_orders(orders).filter(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())


def repeat_purchase_timing(orders: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of buyers without a second order, by days since the first.

    A customer with one order is censored at the latest date of all orders: they
    stay at risk up to that day. Rows exist for days on which someone repeats.
    """
    dated = _dated_orders(orders).filter(F.col("transaction_id").isNotNull())
    per_day = dated.groupBy("customer_id", "transaction_date").agg(F.count("*").alias("orders"))
    days = F.sort_array(F.collect_list(F.struct("transaction_date", "orders")))  # one entry per calendar day at most
    firsts = per_day.groupBy("customer_id").agg(days.alias("days"))
    first, next_day = F.col("days")[0], F.get("days", F.lit(1))
    second = F.when(first["orders"] > 1, first["transaction_date"]).otherwise(next_day["transaction_date"])
    latest = dated.agg(F.max("transaction_date")).scalar()
    timed = firsts.select(second.isNotNull().alias("repeats"),
                          F.date_diff(F.coalesce(second, latest), first["transaction_date"]).alias("days"))
    # From here on there is one row per number of days, however many customers there are.
    per_length = timed.groupBy("days").agg(F.count("*").alias("customers"), F.count_if("repeats").alias("repeats"))
    later = Window.orderBy(F.desc("days"))
    at_risk = per_length.withColumn("at_risk", F.sum("customers").over(later)).filter(F.col("repeats") > 0)
    staying = F.product(1 - F.col("repeats") / F.col("at_risk")).over(Window.orderBy("days"))
    return at_risk.select("days", "at_risk", "repeats", staying.alias("not_repeated")).orderBy("days")


def customer_rfm_scores(orders: DataFrame) -> DataFrame:
    """Recency, frequency and money of every known customer, each scored from 1 (worst) to 5 (best).

    A score is 1 plus the whole fifths of all customers that are strictly worse;
    equal values share it, and a missing value is worse than any other.
    """
    clean = clean_orders(orders)
    latest = clean.agg(F.max("transaction_date")).scalar()
    last_order = clean.groupBy("customer_id").agg(F.max("transaction_date").alias("last_date"))
    customers = (customer_lifetime_stats(orders).filter(F.col("customer_id").isNotNull())
                 .join(last_order, "customer_id")
                 .select("customer_id", F.date_diff(latest, F.col("last_date")).alias("recency_days"),
                         F.col("total_orders").alias("frequency"), F.col("lifetime_revenue").alias("monetary"))
                 .checkpoint(eager=True))
    total = customers.agg(F.count("*")).scalar()
    scored = customers
    for measure, better in (("recency_days", -F.col("recency_days")), ("frequency", F.col("frequency")),
                            ("monetary", F.col("monetary"))):
        worse = count_worse(customers, better).withColumnRenamed("value", f"_{measure}")
        score = (F.lit(1) + F.call_function("div", SCORES * F.col("worse"), total)).cast("int")
        scored = (scored.join(worse, better.eqNullSafe(F.col(f"_{measure}")))
                  .withColumn(f"{measure.removesuffix('_days')}_score", score).drop("worse", f"_{measure}"))
    return scored


def count_worse(rows: DataFrame, value: Column) -> DataFrame:
    """(value, worse) for every distinct value: how many rows have a smaller one, NULL being the smallest.

    Equal values are counted first. The distinct ones are dealt by range, so each
    task adds up its own range and only one total per range is summed in one place.
    """
    counts = rows.groupBy(value.alias("value")).agg(F.count("*").alias("n"))
    ranged = (counts.repartitionByRange(F.asc_nulls_first("value"))
              .withColumn("range", F.spark_partition_id()).checkpoint(eager=True))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("range").agg(F.sum("n").alias("n"))
               .select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    inside = (Window.partitionBy("range").orderBy(F.asc_nulls_first("value"))
              .rowsBetween(Window.unboundedPreceding, -1))
    return (ranged.withColumn("inside", F.coalesce(F.sum("n").over(inside), F.lit(0))).join(offsets, "range")
            .select("value", (F.col("inside") + F.col("offset")).alias("worse")))


def _active_months(orders: DataFrame) -> DataFrame:
    """One row per customer and month with an order: its revenue, and the customer's neighbouring active months."""
    months = (_dated_orders(orders)
              .groupBy("customer_id", month_start(F.col("transaction_date")).alias("month_start_date"))
              .agg(F.coalesce(F.sum("order_revenue"), F.lit(0)).alias("revenue")))
    by_month = Window.partitionBy("customer_id").orderBy("month_start_date")
    return months.withColumns({
        "earlier": F.lag("month_start_date").over(by_month), "earlier_revenue": F.lag("revenue").over(by_month),
        "later": F.lead("month_start_date").over(by_month)})


def revenue_change_bridge(orders: DataFrame) -> DataFrame:
    """Each month's revenue change, split into new, returning, growing, shrinking and absent customers.

    Every active month of a customer counts in that month and, as what was there
    before, in the next one. Months without orders have a row too.
    """
    active = _active_months(orders)
    month, revenue = F.col("month_start_date"), F.col("revenue")
    following = F.add_months(month, 1)
    steady = F.col("earlier") == F.add_months(month, -1)
    change = F.when(steady, revenue - F.col("earlier_revenue"))
    parts = {
        "opening_revenue": (None, revenue),
        "new_revenue": (F.when(F.col("earlier").isNull(), revenue), None),
        "returning_revenue": (F.when(~steady, revenue), None),
        "expansion": (F.when(change > 0, change), None),
        "contraction": (F.when(change < 0, change), None),
        "absent_revenue": (None, F.when(~F.col("later").eqNullSafe(following), -revenue)),
        "closing_revenue": (revenue, None),
    }
    none = F.lit(None).cast("decimal(38,2)")
    moves = F.array(*[
        F.struct(at.alias("month_start_date"),
                 *[(none if part[i] is None else part[i].cast("decimal(38,2)")).alias(name) for name, part in parts.items()])
        for i, at in enumerate((month, following))])
    sums = (active.select(F.explode(moves).alias("move")).select("move.*").groupBy("month_start_date")
            .agg(*[F.sum(name).alias(name) for name in parts]))
    span = active.agg(F.min(month).alias("first"), F.max(month).alias("last")).filter(F.col("first").isNotNull())
    calendar = span.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month_start_date"))
    return (calendar.join(sums, "month_start_date", "left")
            .select("month_start_date", *[round_money(F.coalesce(F.col(name), F.lit(0))).alias(name) for name in parts])
            .orderBy("month_start_date"))


def customer_reactivation(orders: DataFrame, inactive_months: int = 3) -> DataFrame:
    """Per month: active customers, and those back after at least `inactive_months` whole months without an order."""
    back = F.add_months(F.col("earlier"), inactive_months + 1) <= F.col("month_start_date")
    return (_active_months(orders).groupBy("month_start_date")
            .agg(F.count("*").alias("active_customers"), F.count_if(back).alias("reactivated_customers"),
                 round_money(F.coalesce(F.sum(F.when(back, F.col("revenue"))), F.lit(0))).alias("reactivated_revenue"))
            .orderBy("month_start_date"))
