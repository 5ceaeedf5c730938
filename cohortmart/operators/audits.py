"""Pass/fail audits of the staged and mart tables.

Each audit returns rows and never raises: a check is 'PASS' when its count is 0.
Checks on one table are computed in one aggregation pass over that table.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmart.operators.keys import rows_per_key
from cohortmart.schemas import STAGING_OF

# Absolute gap between an order and its re-summed lines that counts as a mismatch.
RECONCILIATION_TOLERANCE = "0.01"


def _status(count_col) -> F.Column:
    return F.when(count_col == 0, F.lit("PASS")).otherwise(F.lit("FAIL"))


def _union_checks(rows) -> DataFrame:
    """Union of (check_name, count) one-row frames with the verdict added."""
    frames = [df.select(F.lit(name).alias("check_name"), F.col("n").cast("bigint").alias("n"))
              for name, df in rows]
    out = reduce(DataFrame.unionByName, frames)
    return out


def _finish(df: DataFrame, count_name: str) -> DataFrame:
    return df.select("check_name", F.col("n").alias(count_name), _status(F.col("n")).alias("check_status"))


def check_row_count_parity(raw: dict, staging: dict) -> DataFrame:
    """Raw against staged row counts for the five sources, ordered by table name."""
    frames = []
    for name, stg_name in STAGING_OF.items():
        frames.append(raw[name].agg(F.count("*").alias("n")).select(
            F.lit(name).alias("table_name"), F.lit("raw").alias("layer"), "n"))
        frames.append(staging[stg_name].agg(F.count("*").alias("n")).select(
            F.lit(name).alias("table_name"), F.lit("staging").alias("layer"), "n"))
    counts = (reduce(DataFrame.unionByName, frames).groupBy("table_name")
              .agg(F.sum(F.when(F.col("layer") == "raw", F.col("n"))).cast("bigint").alias("raw_rows"),
                   F.sum(F.when(F.col("layer") == "staging", F.col("n"))).cast("bigint").alias("staging_rows")))
    diff = F.col("staging_rows") - F.col("raw_rows")
    return (counts.select("table_name", "raw_rows", "staging_rows", diff.alias("diff"),
                          F.when(diff == 0, "PASS").otherwise("FAIL").alias("check_status"))
            .orderBy("table_name"))


def check_order_reconciliation(sales_lines: DataFrame, orders: DataFrame,
                               tolerance: str = RECONCILIATION_TOLERANCE) -> DataFrame:
    """One row comparing each order's revenue with its re-summed, rounded lines.

    Both sides are keyed by transaction id; the line roll-up and the order table
    are hash-partitioned on it, so the join adds no further shuffle of lines.
    """
    lines = (sales_lines.filter(F.col("transaction_id").isNotNull())
             .groupBy("transaction_id")
             .agg(F.round(F.sum("invoice_value"), 2).cast("decimal(18,2)").alias("line_revenue")))
    both = orders.select("transaction_id", "order_revenue").join(lines, "transaction_id")
    gap = F.abs(F.col("order_revenue") - F.col("line_revenue"))
    bad = F.sum(F.when(gap >= F.lit(tolerance).cast("decimal(4,2)"), 1).otherwise(0)).cast("bigint")
    out = both.agg(F.count("*").alias("total_transactions"), bad.alias("bad_transactions"),
                   F.max(gap).cast("decimal(18,2)").alias("max_abs_diff"))
    return out.withColumn("check_status", F.when(F.col("bad_transactions") == 0, "PASS").otherwise("FAIL"))


def _orphans(facts: DataFrame, key: str, dim: DataFrame, dim_key: str) -> DataFrame:
    keys = dim.select(F.col(dim_key).alias(key)).filter(F.col(key).isNotNull()).distinct()
    return facts.select(key).join(keys, key, "left_anti").agg(F.count("*").alias("n"))


def check_referential_integrity(mart: dict) -> DataFrame:
    """Fact rows pointing to no dimension row; NULL dates count, NULL SKUs and customers do not."""
    lines, orders, daily = mart["fact_sales_line"], mart["fact_orders"], mart["fact_marketing_daily"]
    clean = orders.filter(~F.col("is_customer_id_conflicted") & F.col("customer_id").isNotNull())
    rows = [
        ("fact_sales_line: product_sku missing in dim_product",
         _orphans(lines.filter(F.col("product_sku").isNotNull()), "product_sku", mart["dim_product"], "product_sku")),
        ("fact_sales_line: transaction_date missing in dim_date",
         _orphans(lines, "transaction_date", mart["dim_date"], "date")),
        ("fact_orders: customer_id missing in dim_customer (non-conflicted)",
         _orphans(clean, "customer_id", mart["dim_customer"], "customer_id")),
        ("fact_orders: transaction_date missing in dim_date",
         _orphans(orders, "transaction_date", mart["dim_date"], "date")),
        ("fact_marketing_daily: spend_date missing in dim_date",
         _orphans(daily, "spend_date", mart["dim_date"], "date")),
    ]
    return _finish(_union_checks(rows), "orphan_rows")


def _repeated_keys(df: DataFrame, keys) -> DataFrame:
    """Number of distinct key values held by more than one row (NULL parts group together)."""
    return rows_per_key(df, keys).filter(F.col("row_count") > 1).agg(F.count("*").alias("n"))


def check_keys(mart: dict) -> DataFrame:
    """NULL keys and duplicated keys of the mart tables: six checks."""
    lines = mart["fact_sales_line"]
    nulls = lines.agg(F.count_if(F.col("transaction_id").isNull()).alias("a"),
                      F.count_if(F.col("product_sku").isNull()).alias("b"))
    rows = [
        ("fact_sales_line: NULL transaction_id", nulls.select(F.col("a").alias("n"))),
        ("fact_sales_line: NULL product_sku", nulls.select(F.col("b").alias("n"))),
        ("fact_sales_line: duplicate (transaction_id, product_sku)",
         _repeated_keys(lines, ["transaction_id", "product_sku"])),
        ("fact_orders: duplicate transaction_id", _repeated_keys(mart["fact_orders"], ["transaction_id"])),
        ("fact_marketing_daily: duplicate (spend_date, channel)",
         _repeated_keys(mart["fact_marketing_daily"], ["spend_date", "channel"])),
        ("dim_customer: duplicate customer_id", _repeated_keys(mart["dim_customer"], ["customer_id"])),
    ]
    return _finish(_union_checks(rows), "bad_rows")


def check_value_sanity(mart: dict) -> DataFrame:
    """Negative money, non-positive or NULL quantities and discount rates outside [0, 1]."""
    lines = mart["fact_sales_line"].agg(
        F.count_if(F.col("invoice_value") < 0).alias("inv"),
        F.count_if((F.col("quantity") <= 0) | F.col("quantity").isNull()).alias("qty"),
        F.count_if(F.col("avg_price") < 0).alias("price"),
        F.count_if((F.col("discount_rate_applied") < 0) | (F.col("discount_rate_applied") > 1)).alias("rate"),
    )
    orders = mart["fact_orders"].agg(F.count_if(F.col("order_revenue") < 0).alias("n"))
    daily = mart["fact_marketing_daily"].agg(F.count_if(F.col("spend") < 0).alias("n"))
    rows = [
        ("fact_sales_line: invoice_value < 0", lines.select(F.col("inv").alias("n"))),
        ("fact_sales_line: quantity <= 0", lines.select(F.col("qty").alias("n"))),
        ("fact_sales_line: avg_price < 0", lines.select(F.col("price").alias("n"))),
        ("fact_sales_line: discount_rate_applied outside [0, 1]", lines.select(F.col("rate").alias("n"))),
        ("fact_orders: order_revenue < 0", orders),
        ("fact_marketing_daily: spend < 0", daily),
    ]
    return _finish(_union_checks(rows), "bad_rows")


def check_marketing_completeness(marketing_daily: DataFrame) -> DataFrame:
    """Spend days without exactly two distinct channels, and unknown channel values."""
    per_day = (marketing_daily.groupBy("spend_date").agg(F.count_distinct("channel").alias("c"))
               .agg(F.count_if(F.col("c") != 2).alias("n")))
    unknown = marketing_daily.agg(
        F.count_if(F.col("channel").isNotNull() & ~F.col("channel").isin("Online", "Offline")).alias("n"))
    rows = [
        ("fact_marketing_daily: spend_date missing Online or Offline", per_day),
        ("fact_marketing_daily: unknown channel value", unknown),
    ]
    return _finish(_union_checks(rows), "bad_rows")


def data_quality_audit(raw: dict, staging: dict, mart: dict) -> DataFrame:
    """All six audits as one result: audit, check_name, failing count and verdict (25 rows)."""
    parity = check_row_count_parity(raw, staging).select(
        F.lit("check_row_count_parity").alias("audit"), F.col("table_name").alias("check_name"),
        F.abs(F.col("diff")).cast("bigint").alias("failing"), "check_status")
    recon = check_order_reconciliation(mart["fact_sales_line"], mart["fact_orders"]).select(
        F.lit("check_order_reconciliation").alias("audit"), F.lit("order_reconciliation").alias("check_name"),
        F.col("bad_transactions").cast("bigint").alias("failing"), "check_status")

    def named(audit, df, count_name):
        return df.select(F.lit(audit).alias("audit"), "check_name",
                         F.col(count_name).cast("bigint").alias("failing"), "check_status")

    parts = [
        parity, recon,
        named("check_referential_integrity", check_referential_integrity(mart), "orphan_rows"),
        named("check_keys", check_keys(mart), "bad_rows"),
        named("check_value_sanity", check_value_sanity(mart), "bad_rows"),
        named("check_marketing_completeness", check_marketing_completeness(mart["fact_marketing_daily"]), "bad_rows"),
    ]
    return reduce(DataFrame.unionByName, parts)
