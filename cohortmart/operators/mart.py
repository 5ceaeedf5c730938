"""Mart: the star schema of three dimensions and three facts.

Pricing rule of a line, computed exactly and rounded once at the end:

    discount = coupon percentage / 100 when the status is Used or Clicked, else 0
    invoice  = round(quantity × price × (1 − discount) × (1 + (tax or 0)) + (delivery or 0), 2)
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmart.functions import month_start, round_money
from cohortmart.operators.joins import lookup_join

# Coupon statuses that earn the discount.
DISCOUNT_STATUSES = ["Used", "Clicked"]


def dim_date(stg_sales: DataFrame) -> DataFrame:
    """One row per distinct sales date (plus an all-NULL row when a date is NULL)."""
    d = F.col("date")
    return (stg_sales.select(F.col("transaction_date").alias("date")).distinct()
            .select(
                d,
                F.year(d).alias("year"),
                F.month(d).alias("month_num"),
                F.date_format(d, "MMM").alias("month_name"),
                F.date_format(d, "yyyy-MM").alias("year_month"),
                month_start(d).alias("month_start_date"),
            ))


def dim_customer(stg_customers: DataFrame) -> DataFrame:
    """Staged customer rows, not deduplicated."""
    return stg_customers.select("customer_id", "gender", "location", "tenure_months")


def dim_product(stg_sales: DataFrame) -> DataFrame:
    """Distinct (SKU, description, category) among lines with a SKU; no winner is picked."""
    return (stg_sales.filter(F.col("product_sku").isNotNull())
            .select("product_sku", "product_description", "product_category")
            .distinct())


def fact_sales_line(stg_sales: DataFrame, stg_tax: DataFrame, stg_coupons: DataFrame,
                    discount_statuses=None) -> DataFrame:
    """Price every line after looking up tax by category and a coupon by (category, month of year).

    Lookups are not deduplicated: a repeated lookup key multiplies lines, as a
    relational left join does.
    """
    statuses = discount_statuses or DISCOUNT_STATUSES
    lines = stg_sales.select(
        "transaction_id", "product_sku", "customer_id", "transaction_date", "product_category",
        "quantity", "avg_price", "delivery_charges", "coupon_status",
        F.month("transaction_date").alias("_month"),
    )
    # Rates are worked out once for each row of the two lists, not for each line.
    tax = stg_tax.select(
        F.col("product_category").alias("_tax_category"), "gst_rate",
        (F.lit(1) + F.coalesce(F.col("gst_rate"), F.lit(0))).cast("decimal(6,4)").alias("_taxed"))
    rate = (F.coalesce(F.col("discount_pct"), F.lit(0)) / F.lit(100)).cast("decimal(5,4)")
    coupons = stg_coupons.select(
        F.col("product_category").alias("_coupon_category"),
        F.col("month_num").alias("_coupon_month"),
        rate.alias("_discount"), (F.lit(1) - rate).cast("decimal(6,4)").alias("_left"))
    lines = lookup_join(lines, tax, F.col("product_category") == F.col("_tax_category"))
    lines = lookup_join(lines, coupons, (F.col("product_category") == F.col("_coupon_category"))
                        & (F.col("_month") == F.col("_coupon_month")))

    earned = F.col("coupon_status").isin(statuses)
    discount = F.coalesce(F.when(earned, F.col("_discount")), F.lit(0).cast("decimal(5,4)"))
    one = F.lit(1).cast("decimal(6,4)")
    gross = F.col("quantity").cast("decimal(10,0)") * F.col("avg_price")
    net = gross * F.coalesce(F.when(earned, F.col("_left")), one)
    taxed = net * F.coalesce(F.col("_taxed"), one)
    invoice = taxed + F.coalesce(F.col("delivery_charges"), F.lit(0).cast("decimal(12,4)"))
    return lines.select(
        "transaction_id", "product_sku", "customer_id", "transaction_date",
        "quantity", "avg_price", "delivery_charges",
        F.col("gst_rate").cast("decimal(5,4)").alias("gst_rate"),
        discount.cast("decimal(10,4)").alias("discount_rate_applied"),
        round_money(invoice).alias("invoice_value"),
    )


def fact_orders(sales_lines: DataFrame) -> DataFrame:
    """One row per transaction id (NULL ids form one row), flagging several customer ids.

    The customer is the smallest id in byte order and the date the earliest,
    chosen independently.
    """
    return merge_order_parts(order_parts(sales_lines.filter(F.col("transaction_id").isNotNull())), null_id_parts(sales_lines))


def order_parts(sales_lines: DataFrame, apart=()) -> DataFrame:
    """What the given lines add to each transaction: its customer ids, SKUs, sums and earliest date.

    Lines of one transaction that differ in a column of `apart` give rows of their own.

    Few lines share a transaction, so adding them up before the shuffle would
    save little and fill the memory of every task: lines are dealt out once by
    transaction id and added up there.
    """
    keys = ["transaction_id", *apart]
    return (sales_lines.select(*keys, "customer_id", "transaction_date", "product_sku", "quantity", "invoice_value")
            .repartition(*keys).groupBy(*keys)
            .agg(F.collect_set("customer_id").alias("customer_ids"), F.min("transaction_date").alias("transaction_date"),
                 F.sum("invoice_value").alias("revenue"), F.sum("quantity").alias("qty"),
                 F.collect_set("product_sku").alias("skus"))
            .withColumns({"first_customer": F.array_min("customer_ids"), "last_customer": F.array_max("customer_ids")})
            .drop(*apart))


def null_id_parts(sales_lines: DataFrame) -> DataFrame:
    """Lines without a transaction id, reduced to one row per (customer, SKU) with sums and earliest date.

    They all belong to one order, whose customers and SKUs may be too many for one row.
    """
    return (sales_lines.filter(F.col("transaction_id").isNull())
            .groupBy("customer_id", "product_sku")
            .agg(F.min("transaction_date").alias("transaction_date"), F.sum("invoice_value").alias("revenue"),
                 F.sum("quantity").alias("qty")))


def merge_order_parts(parts: DataFrame, null_ids: DataFrame) -> DataFrame:
    """Order rows from `order_parts`, one row for each transaction, and `null_id_parts`.

    The flag comes from the first and last customer id, so that queries that count no customers or SKUs need no sets.
    """
    keyed = parts.select(
        "transaction_id", F.col("first_customer").alias("customer_id"), "transaction_date",
        round_money(F.col("revenue")).alias("order_revenue"), F.col("qty").cast("bigint").alias("items_qty"),
        F.size("skus").cast("bigint").alias("distinct_skus"), F.size("customer_ids").cast("bigint").alias("customer_variants"),
        F.coalesce(F.col("first_customer") < F.col("last_customer"), F.lit(False)).alias("is_customer_id_conflicted"))
    without_id = (null_ids.agg(
        F.min("customer_id").alias("customer_id"), F.min("transaction_date").alias("transaction_date"),
        round_money(F.sum("revenue")).alias("order_revenue"), F.sum("qty").cast("bigint").alias("items_qty"),
        F.count_distinct("product_sku").alias("distinct_skus"), F.count_distinct("customer_id").alias("customer_variants"),
        F.count("*").alias("_parts"))
        .filter(F.col("_parts") > 0)
        .withColumn("is_customer_id_conflicted", F.col("customer_variants") > 1)
        .select(F.lit(None).cast("string").alias("transaction_id"), *keyed.columns[1:]))
    return keyed.unionByName(without_id)


def fact_marketing_daily(stg_spend: DataFrame) -> DataFrame:
    """Two rows per spend row, Offline and Online; NULL amounts keep their row."""
    wide = stg_spend.select(
        "spend_date",
        F.col("offline_spend").alias("Offline"),
        F.col("online_spend").alias("Online"),
    )
    long = wide.unpivot("spend_date", ["Offline", "Online"], "channel", "amount")
    return long.select("spend_date", "channel", round_money(F.col("amount")).alias("spend"))
