"""Hand-worked expectations for a tiny invented shop (worked out by hand from the pricing and KPI rules)."""

from datetime import date
from decimal import Decimal as D

import pytest

from cohortmart.operators import audits, kpis, reports
from cohortmart.plans.build import Layers, MartKpis
from tests.fixtures import golden


@pytest.fixture(scope="module")
def built(spark):
    layers = Layers(golden(spark))
    return layers, MartKpis(layers.fact_orders, layers.fact_marketing_daily)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_invoice_values(built):
    layers, _ = built
    got = rows(layers.fact_sales_line, "transaction_id", "product_sku", "invoice_value")
    assert got == [("O1", "A", D("24.80")), ("O1", "B", D("21.52")), ("O2", "A", D("11.00")),
                   ("O3", "C", D("1.01")), ("O4", "A", D("8.80")), ("O4", "B", D("23.60")),
                   ("O5", "B", D("25.60")), ("O6", "A", D("55.00"))]


def test_orders(built):
    layers, _ = built
    got = rows(layers.fact_orders, "transaction_id", "customer_id", "order_revenue", "is_customer_id_conflicted")
    assert got == [("O1", "9", D("46.32"), False), ("O2", "9", D("11.00"), False), ("O3", "10", D("1.01"), False),
                   ("O4", "10", D("32.40"), True), ("O5", "11", D("25.60"), False), ("O6", "11", D("55.00"), False)]


def test_new_vs_existing(built):
    _, k = built
    got = rows(k.monthly_revenue_new_vs_existing, "month_start_date", "customer_type", "customers", "orders",
               "revenue", "avg_order_value")
    assert got == [(date(2019, 1, 1), "New", 2, 2, D("47.33"), D("23.67")),
                   (date(2019, 2, 1), "Existing", 1, 1, D("11.00"), D("11.00")),
                   (date(2019, 2, 1), "New", 1, 1, D("25.60"), D("25.60")),
                   (date(2019, 4, 1), "Existing", 1, 1, D("55.00"), D("55.00"))]


def test_retention(built):
    _, k = built
    got = rows(k.cohort_retention_rates, "cohort_month", "month_index", "active_customers", "retention_pct")
    assert got == [(date(2019, 1, 1), 0, 2, D("100.00")), (date(2019, 1, 1), 1, 1, D("50.00")),
                   (date(2019, 2, 1), 0, 1, D("100.00")), (date(2019, 2, 1), 2, 1, D("100.00"))]
    assert rows(k.month1_retention_trend, "cohort_month_label", "retention_pct") == [("Jan 2019", D("50.00"))]
    assert rows(k.month1_retention_summary, "period_group", "avg_month1_retention") == [
        ("First Half (Jan–Jun)", D("50.00"))]


def test_headline_and_marketing(built):
    _, k = built
    assert rows(k.exec_kpis, "total_orders", "unique_customers", "total_revenue", "avg_order_value") == [
        (5, 3, D("138.93"), D("27.79"))]
    assert rows(k.monthly_marketing_efficiency, "month_start_date", "revenue", "marketing_spend", "roas") == [
        (date(2019, 1, 1), D("47.33"), D("15.01"), D("3.15")),
        (date(2019, 2, 1), D("36.60"), D("0.00"), None),
        (date(2019, 4, 1), D("55.00"), None, None)]
    assert rows(k.marketing_summary, "total_revenue", "total_marketing_spend", "overall_roas") == [
        (D("138.93"), D("15.01"), D("9.26"))]


def test_customer_kpis(built):
    _, k = built
    assert rows(k.customer_lifetime_stats, "customer_id", "total_orders", "lifetime_revenue") == [
        ("10", 1, D("1.01")), ("11", 2, D("80.60")), ("9", 2, D("57.32"))]
    assert rows(k.repeat_revenue_split, "customer_type", "revenue") == [
        ("One-Time Buyers", D("1.01")), ("Repeat Buyers", D("137.92"))]
    assert rows(k.customer_order_buckets, "bucket_sort", "order_bucket", "customer_count", "revenue",
                "pct_customers", "pct_revenue") == [
        (1, "1 Order", 1, D("1.01"), D("0.3333"), D("0.0073")),
        (2, "2–3 Orders", 2, D("137.92"), D("0.6667"), D("0.9927"))]
    assert rows(k.customer_repeat_summary, "total_customers", "one_time_customers", "repeat_customers",
                "pct_repeat_customers") == [(3, 1, 2, D("0.6667"))]
    assert rows(k.repeat_revenue_summary, "pct_revenue_repeat") == [(D("0.9927"),)]
    assert rows(k.customer_avg_orders, "avg_orders_per_customer") == [(D("1.67"),)]


def test_audits_pass_except_spend_without_sales(built):
    layers, _ = built
    audit = audits.data_quality_audit(layers.raw, layers.staging, layers.mart)
    failing = rows(audit.filter("check_status = 'FAIL'"), "check_name", "failing")
    assert failing == [("fact_marketing_daily: spend_date missing in dim_date", 2)]
    assert audit.count() == 25


def test_reports(built):
    layers, k = built
    lift = reports.month1_retention_lift(k.month1_retention_summary).collect()[0]
    assert (lift.first_half, lift.second_half, lift.relative_lift) == (D("50.00"), None, None)
    heat = rows(reports.cohort_heatmap(k.cohort_retention_rates), "cohort_month", "m1", "m2")
    assert heat == [(date(2019, 1, 1), D("50.00"), None), (date(2019, 2, 1), None, D("100.00"))]
    split = rows(reports.conflict_distribution(layers.fact_orders), "is_customer_id_conflicted", "orders", "revenue")
    assert split == [(False, 5, D("138.93")), (True, 1, D("32.40"))]
