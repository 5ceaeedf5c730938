"""The order table of a stream, kept as what each batch adds to its transactions.

A batch never reads earlier ones: it stores its own lines added up by transaction, and the current order rows are these
parts merged by transaction id. So a batch costs what its own lines cost, however long the history is, and a late line
still changes the customer, date, sums and conflict flag of its order.

Lines without a transaction id all belong to one order whose distinct sets are unbounded, so they are kept apart by
customer, SKU and date, and that one order is recomputed from these rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmart.operators import mart, staging


def priced_lines(raw_lines: DataFrame, stg_tax: DataFrame, stg_coupons: DataFrame) -> DataFrame:
    """Raw sales lines of a batch, staged and priced, with the columns that orders are made of."""
    lines = mart.fact_sales_line(staging.stg_online_sales(raw_lines), stg_tax, stg_coupons)
    return lines.select("transaction_id", "customer_id", "transaction_date", "product_sku", "quantity",
                        "invoice_value")


def merge_lines(store, lines: DataFrame, batch_id: int) -> None:
    """Add a batch of priced lines to the order table. Applying a batch again changes nothing."""
    apart = {f"_{c}": F.when(F.col("transaction_id").isNull(), F.col(c)) for c in ("customer_id", "product_sku", "transaction_date")}
    parts = store.write_batch("fact_orders_versions", mart.order_parts(lines.withColumns(apart), list(apart)), batch_id)
    store.write_batch("null_id_lines", parts.filter(F.col("transaction_id").isNull())
                      .select(F.col("first_customer").alias("customer_id"), F.array_min("skus").alias("product_sku"),
                              "transaction_date", "revenue", "qty"), batch_id)


def merged_orders(parts: DataFrame, null_ids: DataFrame) -> DataFrame:
    """Order rows over the parts of all batches."""
    def united(sets: str):
        return F.array_distinct(F.flatten(F.collect_list(sets))).alias(sets)

    whole = (parts.filter(F.col("transaction_id").isNotNull()).repartition("transaction_id").groupBy("transaction_id")
             .agg(united("customer_ids"), F.min("first_customer").alias("first_customer"),
                  F.max("last_customer").alias("last_customer"), F.min("transaction_date").alias("transaction_date"),
                  F.sum("revenue").alias("revenue"), F.sum("qty").alias("qty"), united("skus")))
    return mart.merge_order_parts(whole, null_ids)
