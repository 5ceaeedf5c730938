"""Discount and tax rates are worked out once for each row of their lists, not again for every sales line."""

from datetime import date
from decimal import Decimal

from cohortmart.operators import mart

LINES = ("transaction_id string, product_sku string, customer_id string, transaction_date date, product_category string, "
         "quantity int, avg_price decimal(12,4), delivery_charges decimal(12,4), coupon_status string")


def test_lines_are_priced_without_a_division(spark):
    day, price = date(2019, 3, 7), Decimal("10.0000")
    lines = spark.createDataFrame([(str(i), "A", "1", day, category, 3, price, None, status) for i, (category, status) in enumerate(
        [("Cups", "Used"), ("Cups", "Not Used"), ("Cups", None), ("Bags", "Clicked"), ("Hats", "Used"), (None, "Used")])], LINES)
    tax = spark.createDataFrame([("Cups", Decimal("0.1800")), ("Hats", None)], "product_category string, gst_rate decimal(5,4)")
    coupons = spark.createDataFrame([("Cups", 3, Decimal("20.00")), ("Bags", 3, Decimal("10.00")), ("Hats", 3, None)],
                                    "product_category string, month_num int, discount_pct decimal(5,2)")
    priced = mart.fact_sales_line(lines, tax, coupons)
    got = {r.transaction_id: (r.discount_rate_applied, r.invoice_value) for r in priced.collect()}
    assert got == {"0": (Decimal("0.2"), Decimal("28.32")), "1": (0, Decimal("35.40")), "2": (0, Decimal("35.40")),
                   "3": (Decimal("0.1"), Decimal("27.00")), "4": (0, Decimal("30.00")), "5": (0, Decimal("30.00"))}
    plan = priced._jdf.queryExecution().optimizedPlan().toString()
    assert " / " in plan and " / " not in plan.splitlines()[0]
