"""Retention estimates read the orders once, however many counts rest on them."""

from datetime import date

from cohortmart.operators import approx


def test_customers_first_months_are_worked_out_once(spark):
    orders = spark.createDataFrame(
        [("1", "a", date(2019, 1, 5), False), ("2", "a", date(2019, 2, 5), False), ("3", "b", date(2019, 1, 7), False),
         ("4", "b", date(2019, 2, 7), True)],
        "transaction_id string, customer_id string, transaction_date date, is_customer_id_conflicted boolean")
    rates = approx.approx_cohort_retention(orders)
    assert [tuple(r) for r in rates.collect()] == [(date(2019, 1, 1), 0, 2.0, 2.0, 100.0), (date(2019, 1, 1), 1, 1.0, 2.0, 50.0)]
    assert "Window" not in rates._jdf.queryExecution().optimizedPlan().toString()
