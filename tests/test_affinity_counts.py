"""Products of long and short orders are counted in one reading of the lines."""

from cohortmart.operators import baskets, mart

LINES = "transaction_id string, customer_id string, transaction_date date, product_sku string, quantity int, invoice_value decimal(18,2)"


def lines_frame(spark, rows):
    return spark.createDataFrame([(t, c, None, sku, 1, None) for t, c, sku in rows], LINES)


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_affinity_of_long_and_short_orders_reads_lines_once(spark, monkeypatch):
    monkeypatch.setattr(baskets, "CHUNK", 2)
    lines = lines_frame(spark, [("1", "a", sku) for sku in "pqrst"] + [("2", "a", "p"), ("2", "a", "q"), ("3", "b", "p"), ("3", "b", "p")])
    found = baskets.product_affinity(lines, mart.fact_orders(lines))
    assert "customer_id" not in plan_of(found)  # the counts are stored, not derived from the lines again
    rows = {(r.product_a, r.product_b): (r.orders_together, r.orders_a, r.orders_b, r.lift) for r in found.collect()}
    assert len(rows) == 10
    assert rows["p", "q"] == (2, 3, 2, 1.0)
    assert rows["s", "t"] == (1, 1, 1, 3.0)
