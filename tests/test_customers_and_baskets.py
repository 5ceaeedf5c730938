"""Customer and basket analyses: reference SQL, hand-worked orders and the quality of recommendations.

Orders and baskets below are made up for the tests.
"""

import collections
import datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortmart import jobs
from cohortmart.operators import baskets, customers, customers_sql
from tests.conftest import assert_same_rows, duck_over, rows_of_duck, rows_of_spark

CASES = {
    "repeat_purchase_timing": customers_sql.REPEAT_PURCHASE_TIMING_SQL,
    "customer_rfm_scores": customers_sql.CUSTOMER_RFM_SCORES_SQL,
    "revenue_change_bridge": customers_sql.REVENUE_CHANGE_BRIDGE_SQL,
    "customer_reactivation": customers_sql.CUSTOMER_REACTIVATION_SQL,
    "product_affinity": customers_sql.PRODUCT_AFFINITY_SQL,
}
ORDERS = "transaction_id string, customer_id string, transaction_date date, order_revenue decimal(18,2), is_customer_id_conflicted boolean"


def orders_of(spark, rows):
    """Clean orders from (customer, ISO date, revenue)."""
    return spark.createDataFrame([(f"T{i}", c, d and datetime.date.fromisoformat(d), None if r is None else D(r), False)
                                  for i, (c, d, r) in enumerate(rows)], ORDERS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    got = getattr(jobs, name)(spark, f"{data_dir}/{folder}")
    con = duck_over(f"{data_dir}/{folder}")
    columns = [d[0] for d in con.execute(CASES[name]).description]
    assert_same_rows(rows_of_spark(got.select(columns)), rows_of_duck(con, CASES[name]))


def test_repeat_timing_with_ties_and_censored_customers(spark):
    orders = orders_of(spark, [("a", "2020-01-01", 1), ("a", "2020-01-11", 1), ("a", "2020-02-01", 1), ("b", "2020-01-05", 1),
                               ("b", "2020-01-15", 1), ("c", "2020-02-01", 1), ("d", "2020-01-30", 1), ("e", "2020-01-02", 1),
                               ("e", "2020-01-02", 1), ("f", "2020-01-20", 1), (None, "2020-03-01", 1), ("g", None, 1)])
    rows = [tuple(r) for r in customers.repeat_purchase_timing(orders).collect()]
    # e repeats at once, c and d are seen for 0 and 2 days, a and b repeat after 10, f is seen for 12.
    assert rows == [(0, 6, 1, pytest.approx(5 / 6)), (10, 3, 2, pytest.approx(5 / 6 / 3))]


def test_bridge_adds_up_over_a_month_without_orders(spark):
    orders = orders_of(spark, [("a", "2019-11-03", 10), ("b", "2019-11-05", 5), ("a", "2019-12-01", 4), ("b", "2019-12-24", 9),
                               ("c", "2019-12-31", None), ("a", "2020-02-02", 7), ("d", "2020-02-29", 1)])
    rows = customers.revenue_change_bridge(orders).collect()
    assert [tuple(map(int, r[1:])) for r in rows] == [
        (0, 15, 0, 0, 0, 0, 15), (15, 0, 0, 4, -6, 0, 13), (13, 0, 0, 0, 0, -13, 0), (0, 1, 7, 0, 0, 0, 8)]
    assert all(sum(r[1:7]) == r.closing_revenue for r in rows)
    assert customers.revenue_change_bridge(orders.limit(0)).count() == 0


def test_reactivation_needs_three_whole_months_between(spark):
    orders = orders_of(spark, [("a", "2020-01-31", 1), ("a", "2020-05-01", 2), ("b", "2020-01-01", 3), ("b", "2020-04-30", 4),
                               ("c", "2019-11-30", 5), ("c", "2020-05-02", 6), ("c", "2020-05-09", 6)])
    rows = {str(r[0]): tuple(r[1:]) for r in customers.customer_reactivation(orders).collect()}
    assert rows["2020-05-01"] == (2, 2, D("14.00")) and rows["2020-04-01"] == (1, 0, D("0.00"))


def test_worse_counts_over_ties_and_missing_values(spark):
    values = [5, 1, None, 5, 9, 1, 1, None]
    got = customers.count_worse(spark.createDataFrame([(v,) for v in values], "v int"), F.col("v"))
    assert {r.value: r.worse for r in got.collect()} == {None: 0, 1: 2, 5: 5, 9: 7}


def test_affinity_splits_an_order_of_thousands_of_products(spark):
    skus = [f"P{i:04}" for i in range(1_500)]
    held = {"T0": skus, "T1": ["P0000", "P1499", "x"], "T2": ["x"], "T3": ["P0000", "x", None]}
    lines = spark.createDataFrame([(t, s) for t, order in held.items() for s in order * 2], "transaction_id string, product_sku string")
    got = baskets.product_affinity(lines, orders_of(spark, [("c", "2020-01-01", 1)] * 4))
    counts = collections.Counter((a, b) for order in held.values() for a in order for b in order if a and b and a < b)
    assert got.count() == len(counts) and got.filter("orders_together > 1").count() == sum(n > 1 for n in counts.values())
    row = got.filter("product_a = 'P0000' and product_b = 'x'").first()
    assert (row.orders_together, row.orders_a, row.orders_b, row.lift) == (2, 3, 3, pytest.approx(2 * 4 / 9))


def test_recommendations_find_hidden_orders(spark, data_dir):
    lines, orders = (getattr(jobs, t)(spark, f"{data_dir}/sf0.01") for t in ("fact_sales_line", "fact_orders"))
    clean = orders.filter("not is_customer_id_conflicted and customer_id is not null and transaction_date is not null")
    last = Window.partitionBy("customer_id").orderBy(F.desc("transaction_date"), "transaction_id")
    hidden = (clean.withColumn("n", F.count("*").over(Window.partitionBy("customer_id"))).withColumn("k", F.row_number().over(last))
              .filter("n > 1 and k = 1").select("customer_id", "transaction_id").checkpoint())
    known = orders.join(hidden, "transaction_id", "left_anti").checkpoint()
    got = baskets.product_recommendations(lines, known).checkpoint()

    owned, by_order = collections.defaultdict(set), collections.defaultdict(set)
    for t, s in lines.select("transaction_id", "product_sku").filter("product_sku is not null").collect():
        by_order[t].add(s)
    popular = collections.Counter()
    for t, c in known.filter("not is_customer_id_conflicted").select("transaction_id", "customer_id").collect():
        popular.update(by_order[t])
        owned[c] |= by_order[t]
    recommended = collections.defaultdict(list)
    for r in got.orderBy("customer_id", "rank").collect():
        recommended[r.customer_id].append(r)
    ranked = [s for s, _ in popular.most_common()]
    for customer, rows in recommended.items():
        assert [r.rank for r in rows] == list(range(1, min(10, len(popular) - len(owned[customer])) + 1))
        assert not owned[customer] & {r.product_sku for r in rows} and all(a.score >= b.score for a, b in zip(rows, rows[1:]))
    hits = base = 0
    for customer, order in hidden.collect():
        new = [s for s in ranked if s not in owned[customer]][:10]
        base += bool(by_order[order] & set(new))
        hits += bool(by_order[order] & {r.product_sku for r in recommended[customer]})
    print("hidden orders found", hits, "by popularity", base)
    assert hits >= 0.8 * base > 0
