"""Identity groups against a brute-force union-find, sketch error bounds, held-out model quality, plan shape."""

import random

import pytest
from pyspark.sql import functions as F

from cohortmart import jobs
from cohortmart.operators import approx, identity, kpis, models
from cohortmart.plans.build import Layers
from tests.fixtures import raw_frames, sale


def brute_force_groups(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_tid = {}
    for tid, cust in pairs:
        if tid is not None and cust is not None:
            by_tid.setdefault(tid, set()).add(cust)
    linked = set()
    for custs in by_tid.values():
        custs = sorted(custs)
        if len(custs) > 1:
            linked.update(custs)
            for c in custs[1:]:
                parent[find(c)] = find(custs[0])
    groups = {}
    for c in linked:
        groups.setdefault(find(c), []).append(c)
    return {c: (min(g), len(g)) for g in groups.values() for c in g}


def test_identity_groups_match_union_find(spark):
    rnd = random.Random(5)
    # Invented ids: a long chain, a hub shared by many transactions, repeats, NULLs and case-sensitive ids.
    pairs = [(f"t{i}", f"c{i}") for i in range(40)] + [(f"t{i}", f"c{i + 1}") for i in range(0, 39, 2)]
    pairs += [(f"h{i}", "hub") for i in range(30)] + [(f"h{i}", f"x{i}") for i in range(30)]
    pairs += [("t0", "c0"), (None, "c5"), ("n1", None), ("k1", "Ab"), ("k1", "ab"), ("k2", "ab"), ("k2", "ab ")]
    pairs += [(f"r{rnd.randint(0, 60)}", f"z{rnd.randint(0, 80)}") for _ in range(200)]
    sales = [sale(c, t, "1/1/2019", "QXA", "Kitchen", 1, "1", "0", "no") for t, c in pairs]
    stg = Layers(raw_frames(spark, sales=sales)).stg_online_sales
    got = {r.customer_id: (r.group_id, r.group_size) for r in identity.conflict_customer_groups(stg).collect()}
    cleaned = [(t, None if c is None else c.strip(" ") or None) for t, c in pairs]
    assert got == brute_force_groups(cleaned)


@pytest.fixture(scope="module")
def orders(spark, data_dir):
    return jobs.stored_layers(spark, f"{data_dir}/sf0.001").mart["fact_orders"]


def test_sketched_counts_within_five_percent(orders):
    exact = {r.month_start_date: r.n for r in kpis.clean_orders(orders).filter("customer_id IS NOT NULL")
             .groupBy(F.trunc("transaction_date", "month").alias("month_start_date"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    got = {r.month_start_date: r.active_customers for r in approx.approx_monthly_active_customers(orders).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
    e = kpis.exec_kpis(orders).collect()[0]
    a = approx.approx_exec_kpis(orders).collect()[0]
    assert abs(a.total_orders - e.total_orders) <= 0.05 * e.total_orders
    assert abs(a.unique_customers - e.unique_customers) <= 0.05 * e.unique_customers
    assert a.total_revenue == pytest.approx(float(e.total_revenue))
    rates = {(r.cohort_month, r.month_index): r for r in
             kpis.cohort_retention_rates(kpis.cohort_retention(orders)).collect()}
    sketched = {(r.cohort_month, r.month_index): r for r in approx.approx_cohort_retention(orders).collect()}
    assert set(sketched) == set(rates)
    for key, r in rates.items():
        s = sketched[key]
        assert abs(s.active_customers - r.active_customers) <= 0.05 * r.active_customers
        assert abs(s.retention_pct - float(r.retention_pct)) <= 0.05 * float(r.retention_pct)


def test_models_beat_naive_baselines_on_held_out_customers(spark, data_dir):
    mart = jobs.stored_layers(spark, f"{data_dir}/sf0.01").mart
    data = models.training_set(mart["fact_orders"], mart["dim_customer"])
    train, test = data.randomSplit([0.7, 0.3], seed=11)
    clv = models.fit_lifetime_value(train)
    mean = train.agg(F.avg("future_revenue")).first()[0]
    naive = test.select(F.sqrt(F.avg((F.col("future_revenue") - F.lit(mean)) ** 2))).first()[0]
    assert models.holdout_rmse(clv, test) < naive
    assert models.holdout_auc(models.fit_churn(train), test) > 0.7


def test_attribution_parts_add_up_to_revenue(spark, data_dir):
    mart = jobs.stored_layers(spark, f"{data_dir}/sf0.001").mart
    out = models.marketing_attribution_model(mart["fact_orders"], mart["fact_marketing_daily"])
    per_month = out.groupBy("month_start_date").agg(
        (F.sum("attributed_revenue") + F.first("baseline_revenue")).alias("parts"))
    actual = {r.month: float(r.revenue or 0) for r in kpis.clean_orders(mart["fact_orders"])
              .groupBy(F.trunc("transaction_date", "month").alias("month")).agg(F.sum("order_revenue").alias("revenue")).collect()}
    parts = {r.month_start_date: r.parts for r in per_month.collect()}
    assert actual.keys() <= parts.keys()
    for month, revenue in parts.items():
        assert revenue == pytest.approx(actual.get(month, 0), abs=0.05)


def test_lookups_are_broadcast_and_no_python_runs(spark, data_dir):
    layers = jobs.layers_of(spark, f"{data_dir}/sf0.001")
    plan = layers.fact_sales_line._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
    for df in (layers.fact_orders, jobs.kpis_of(spark, f"{data_dir}/sf0.001").monthly_revenue_new_vs_existing):
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    raw = jobs.read_raw_tables(spark, f"{data_dir}/sf0.001")
    a = Layers(raw).fact_orders
    b = Layers(dict(raw, online_sales=raw["online_sales"].repartition(13))).fact_orders
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
