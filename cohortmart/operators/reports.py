"""Report tables for dashboards: dataset profile, conflict split, retention views and slices.

Slices through a dimension aggregate the fact side to the dimension key first
and join afterwards: the join then carries one row per key instead of one per
fact row, and a hot key (a wholesale customer, a best-selling SKU) is already
collapsed by map-side partial aggregation before any shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmart.functions import exact_ratio, round_money


def dataset_profile(stg_sales: DataFrame, stg_spend: DataFrame) -> DataFrame:
    """One row: sales period, line count, distinct transactions, customers and categories, spend rows."""
    sales = stg_sales.agg(
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        F.count("*").alias("line_items"),
        F.count_distinct("transaction_id").alias("transactions"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("product_category").alias("categories"),
    )
    spend = stg_spend.agg(F.count("*").alias("spend_records"))
    # Two one-row aggregates side by side: union them with NULL padding, then take each column's value.
    cols = sales.columns + spend.columns
    padded = (sales.select(*sales.columns, F.lit(None).cast("bigint").alias("spend_records"))
              .unionByName(spend.select(*[F.lit(None).cast(sales.schema[c].dataType).alias(c) for c in sales.columns],
                                        "spend_records")))
    return padded.agg(*[F.max(c).alias(c) for c in cols]).select(
        "first_date", "last_date", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                     for c in cols if c not in ("first_date", "last_date")])


def conflict_distribution(orders: DataFrame) -> DataFrame:
    """Orders and gross revenue per conflict flag; the rows add up to all orders."""
    return (orders.groupBy("is_customer_id_conflicted")
            .agg(F.count("*").alias("orders"), round_money(F.sum("order_revenue")).alias("revenue")))


def cohort_heatmap(rates: DataFrame, months=range(1, 7)) -> DataFrame:
    """One row per cohort with retention at offsets 1..6 side by side (NULL where absent)."""
    cells = [F.max(F.when(F.col("month_index") == k, F.col("retention_pct"))).cast("decimal(18,2)").alias(f"m{k}")
             for k in months]
    return rates.groupBy("cohort_month").agg(*cells).orderBy(F.asc_nulls_last("cohort_month"))


def lifecycle_retention_curve(rates: DataFrame) -> DataFrame:
    """Retention per offset pooled over cohorts, weighted by cohort size."""
    return (rates.groupBy("month_index")
            .agg(F.sum("active_customers").alias("active_customers"),
                 F.sum("cohort_customers").alias("cohort_customers"))
            .withColumn("retention_pct",
                        exact_ratio(F.col("active_customers"), F.col("cohort_customers"), 2, scale_by=100))
            .orderBy("month_index"))


def month1_retention_lift(summary: DataFrame, first_label: str = None, second_label: str = None) -> DataFrame:
    """One row: relative change of mean month-one retention from the first group to the second."""
    from cohortmart.operators.kpis import FIRST_HALF_LABEL, SECOND_HALF_LABEL
    first_label = first_label or FIRST_HALF_LABEL
    second_label = second_label or SECOND_HALF_LABEL
    pick = lambda label: F.max(F.when(F.col("period_group") == label, F.col("avg_month1_retention")))
    wide = summary.agg(pick(first_label).cast("decimal(18,2)").alias("first_half"),
                       pick(second_label).cast("decimal(18,2)").alias("second_half"))
    return wide.withColumn("relative_lift",
                           exact_ratio(F.col("second_half") - F.col("first_half"), F.col("first_half"), 4))


def revenue_by_dimension(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, by, measure: str,
                         count_name: str = "row_count", total_name: str = "revenue") -> DataFrame:
    """Left-join a fact to a dimension on one key and sum a measure by dimension attributes.

    Facts with no match fall into the all-NULL group; a key held by several
    dimension rows multiplies its facts, as a relational join does.
    """
    by = [by] if isinstance(by, str) else list(by)
    per_key = (facts.groupBy(F.col(fact_key).alias("_key"))
               .agg(F.count("*").alias("_rows"), F.sum(measure).alias("_sum")))
    attrs = dim.select(F.col(dim_key).alias("_key"), *by)
    joined = per_key.join(attrs, "_key", "left")
    return (joined.groupBy(*by)
            .agg(F.sum("_rows").cast("bigint").alias(count_name), round_money(F.sum("_sum")).alias(total_name)))


def revenue_by_product_category(sales_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Priced-line revenue by product category of the product dimension."""
    return revenue_by_dimension(sales_lines, products, "product_sku", "product_sku", "product_category",
                                "invoice_value")


def revenue_by_customer_location(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order revenue by customer location and gender of the customer dimension."""
    return revenue_by_dimension(orders, customers, "customer_id", "customer_id", ["location", "gender"],
                                "order_revenue")


def revenue_by_year_month(orders: DataFrame, dates: DataFrame) -> DataFrame:
    """Order revenue by calendar month of the date dimension."""
    return revenue_by_dimension(orders, dates, "transaction_date", "date", "year_month", "order_revenue")


def spend_by_channel_month(marketing_daily: DataFrame, dates: DataFrame) -> DataFrame:
    """Daily spend by calendar month of the date dimension and channel."""
    per_key = (marketing_daily.groupBy("spend_date", "channel")
               .agg(F.count("*").alias("_rows"), F.sum("spend").alias("_sum")))
    attrs = dates.select(F.col("date").alias("spend_date"), "year_month")
    joined = per_key.join(attrs, "spend_date", "left")
    return (joined.groupBy("year_month", "channel")
            .agg(F.sum("_rows").cast("bigint").alias("row_count"), round_money(F.sum("_sum")).alias("spend")))


def cohort_revenue(orders: DataFrame) -> DataFrame:
    """Revenue per first-purchase cohort and month offset, cumulative per cohort and per cohort customer.

    Built on customer-month rows (one per customer and month), so per-customer
    work is bounded by calendar months; the running total is a window over one
    cohort's offsets.
    """
    from pyspark.sql import Window
    from cohortmart.operators.kpis import _customer_months_with_cohort
    cm = _customer_months_with_cohort(orders).filter(F.col("cohort_month").isNotNull()
                                                     & F.col("month_start_date").isNotNull())
    m, c = F.col("month_start_date"), F.col("cohort_month")
    index = (F.lit(12) * (F.year(m) - F.year(c)) + (F.month(m) - F.month(c))).cast("int")
    per = (cm.groupBy("cohort_month", index.alias("month_index"))
           .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("_revenue")))
    sizes = per.filter(F.col("month_index") == 0).select("cohort_month", F.col("active_customers")
                                                         .alias("cohort_customers"))
    running = F.sum("_revenue").over(Window.partitionBy("cohort_month").orderBy("month_index")
                                     .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = per.join(sizes, "cohort_month").withColumn("_cum", running)
    return (out.select("cohort_month", "month_index", "active_customers", "cohort_customers",
                       round_money(F.col("_revenue")).alias("revenue"),
                       round_money(F.col("_cum")).alias("cumulative_revenue"),
                       exact_ratio(F.col("_cum"), F.col("cohort_customers"), 2).alias("revenue_per_cohort_customer"))
            .orderBy("cohort_month", "month_index"))


def coupon_discount_by_month(sales_lines: DataFrame) -> DataFrame:
    """Per month of the line date: lines, discounted lines, gross value, discount granted and invoiced value.

    Gross value is quantity × price before discount, tax and delivery; the
    discount granted is gross value × applied rate; both exact, rounded once.
    """
    gross = F.col("quantity").cast("decimal(10,0)") * F.col("avg_price")
    discount = gross * F.col("discount_rate_applied")
    per = (sales_lines.groupBy(F.trunc("transaction_date", "month").alias("month_start_date"))
           .agg(F.count("*").alias("lines"),
                F.count_if(F.col("discount_rate_applied") > 0).alias("discounted_lines"),
                F.sum(gross).alias("_gross"), F.sum(discount).alias("_discount"),
                F.sum("invoice_value").alias("_invoice")))
    return (per.select("month_start_date", "lines", "discounted_lines",
                       round_money(F.col("_gross")).alias("gross_value"),
                       round_money(F.col("_discount")).alias("discount_value"),
                       round_money(F.col("_invoice")).alias("invoice_value"),
                       exact_ratio(round_money(F.col("_discount")), round_money(F.col("_gross")), 4)
                       .alias("discount_share"))
            .orderBy(F.asc_nulls_last("month_start_date")))
