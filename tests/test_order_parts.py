"""Merging what batches add to their orders."""

from pyspark.sql import functions as F

from cohortmart.operators import mart
from cohortmart.streaming.order_state import merged_orders

LINES = "transaction_id string, customer_id string, transaction_date date, product_sku string, quantity int, invoice_value decimal(18,2)"


def lines_frame(spark, rows):
    return spark.createDataFrame([(t, c, None, sku, 1, None) for t, c, sku in rows], LINES)


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_clean_orders_need_no_sets(spark):
    lines = lines_frame(spark, [("1", "a", "p"), ("1", "b", "p"), ("2", "a", "p"), ("3", None, "p")])
    parts, null_ids = mart.order_parts(lines).checkpoint(), mart.null_id_parts(lines).checkpoint()
    orders = merged_orders(parts, null_ids)
    clean = orders.filter(~F.col("is_customer_id_conflicted")).select("transaction_id")
    assert sorted(r[0] for r in clean.collect() if r[0]) == ["2", "3"]
    assert "collect_list" not in plan_of(clean)
