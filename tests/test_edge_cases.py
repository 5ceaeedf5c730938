"""Cleaning, parsing and rounding rules on small invented rows, odd values included."""

from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from cohortmart.operators import kpis, mart, staging
from cohortmart.plans.build import Layers
from tests.fixtures import raw_frames, sale


def staged_dates(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "transaction_date string")
    from cohortmart.functions import parse_mdy_date
    return [r[0] for r in df.select(parse_mdy_date(F.col("transaction_date"))).collect()]


def test_date_shapes(spark):
    got = staged_dates(spark, ["3/7/2019", "03/07/2019", " 1/5/2019", "2019-01-05", "1/5/19", "1/5/2019\n", None])
    assert got == [date(2019, 3, 7), date(2019, 3, 7), None, None, None, None, None]


def test_impossible_date_raises(spark):
    with pytest.raises(Exception, match="(?i)invalid|date"):
        staged_dates(spark, ["2/30/2019"])


def test_tax_text_that_is_not_a_number_raises(spark):
    raw = raw_frames(spark, tax=[("Tools", "abc")])
    with pytest.raises(Exception, match="(?i)not a number|cast|abc"):
        staging.stg_tax_amount(raw["tax_amount"]).collect()


def test_tax_rates(spark):
    raw = raw_frames(spark, tax=[("Tools", "18%"), (" Toys ", " 18% "), ("Books", "5%"), ("", None)])
    got = [tuple(r) for r in staging.stg_tax_amount(raw["tax_amount"]).collect()]
    assert got == [("Tools", D("0.1800")), ("Toys", D("0.1800")), ("Books", D("0.0500")), (None, None)]


def test_gender_title_case_and_blanks(spark):
    rows = [(" 7 ", g, " northgate", 3) for g in ["f", " M ", "FEMALE", "non-BINARY", "n/a", "", "  ", None]]
    got = [tuple(r) for r in staging.stg_customer_data(raw_frames(spark, customers=rows)["customer_data"]).collect()]
    assert [g for _, g, _, _ in got] == ["F", "M", "Female", "Non-Binary", "N/A", "", "", None]
    assert {(c, loc) for c, _, loc, _ in got} == {("7", "northgate")}


def test_coupon_status_and_ids(spark):
    statuses = [" used ", "YES", "y", "CLICKED", "not used", "no", "N", "Expired", "", "  ", None]
    sales = [sale("  ", f"T{i}", "1/1/2019", "QXA", "Kitchen", 1, "1", "0", s) for i, s in enumerate(statuses)]
    got = staging.stg_online_sales(raw_frames(spark, sales=sales)["online_sales"]).collect()
    assert [r.coupon_status for r in got] == ["Used", "Used", "Used", "Clicked", "Not Used", "Not Used",
                                              "Not Used", "Expired", "", "", None]
    assert {r.customer_id for r in got} == {None}


def test_month_names(spark):
    rows = [(m, "Tools", "C", D("10")) for m in ["Jan", " feb", "SEP", "Sept", "January", None]]
    got = staging.stg_discount_coupon(raw_frames(spark, coupons=rows)["discount_coupon"]).collect()
    assert [r.month_num for r in got] == [1, 2, 9, None, None, None]


def test_mean_is_rounded_once(spark):
    # 5,000 orders of 0.01 and 5,001 of 0.00 average 0.004999..., which rounds to 0.00.
    orders = spark.range(10001).select(
        F.col("id").cast("string").alias("transaction_id"), F.lit("c").alias("customer_id"),
        F.lit(date(2019, 1, 1)).alias("transaction_date"),
        F.when(F.col("id") < 5000, F.lit(D("0.01"))).otherwise(F.lit(D("0.00"))).cast("decimal(18,2)")
        .alias("order_revenue"),
        F.lit(False).alias("is_customer_id_conflicted"))
    assert kpis.exec_kpis(orders).collect()[0].avg_order_value == D("0.00")


def test_null_spend_keeps_its_row(spark):
    raw = raw_frames(spark, spend=[("1/1/2019", D("10.005"), None)])
    got = sorted(tuple(r) for r in mart.fact_marketing_daily(staging.stg_marketing_spend(raw["marketing_spend"]))
                 .collect())
    assert got == [(date(2019, 1, 1), "Offline", D("10.01")), (date(2019, 1, 1), "Online", None)]


def test_null_customer_orders_and_conflicts(spark):
    sales = [
        sale(None, "T1", "1/3/2019", "QXA", "Kitchen", 1, "10", "0", "no"),      # no customer at all: clean
        sale("5", "T2", "1/9/2019", "QXA", "Kitchen", 1, "10", "0", "no"),       # conflicted earliest order
        sale("6", "T2", "1/9/2019", "QXB", "Kitchen", 1, "10", "0", "no"),
        sale("5", "T3", "12/30/2019", "QXA", "Kitchen", 1, "10", "0", "no"),     # first clean order of 5
        sale("5", "T4", "1/2/2020", "QXA", "Kitchen", 1, "10", "0", "no"),       # December to January is 1
        sale("5", "T5", "12/31/2019", "QXA", "Kitchen", 1, "10", "0", "no"),     # second order in first month
    ]
    layers = Layers(raw_frames(spark, sales=sales))
    first = {r.customer_id: r.first_purchase_date for r in kpis.first_purchase(layers.fact_orders).collect()}
    assert first == {None: date(2019, 1, 3), "5": date(2019, 12, 30)}
    ret = sorted(tuple(r) for r in kpis.cohort_retention(layers.fact_orders).collect())
    assert ret == [(date(2019, 12, 1), 0, 1), (date(2019, 12, 1), 1, 1)]
    k1 = sorted((r.month_start_date, r.customer_type, r.orders) for r in
                kpis.monthly_revenue_new_vs_existing(layers.fact_orders).collect())
    assert k1 == [(date(2019, 12, 1), "New", 2), (date(2020, 1, 1), "Existing", 1)]
    assert kpis.exec_kpis(layers.fact_orders).collect()[0].total_revenue == D("40.00")


def test_order_buckets_edges(spark):
    counts = [1, 2, 3, 4, 5, 6, 10, 11, 20, 21]
    lifetime = spark.createDataFrame([(str(i), n, D("1.00")) for i, n in enumerate(counts)],
                                     "customer_id string, total_orders bigint, lifetime_revenue decimal(18,2)")
    got = {r.bucket_sort: r.customer_count for r in kpis.customer_order_buckets(lifetime).collect()}
    assert got == {1: 1, 2: 2, 3: 2, 4: 2, 5: 2, 6: 1}


def test_empty_inputs_keep_one_row_kpis(spark):
    layers = Layers(raw_frames(spark))
    k = kpis.exec_kpis(layers.fact_orders).collect()
    assert [tuple(r) for r in k] == [(0, 0, None, None)]
    from cohortmart.operators import audits
    recon = audits.check_order_reconciliation(layers.fact_sales_line, layers.fact_orders).collect()[0]
    assert (recon.total_transactions, recon.bad_transactions, recon.check_status) == (0, None, "FAIL")
    summary = kpis.customer_repeat_summary(kpis.customer_lifetime_stats(layers.fact_orders)).collect()[0]
    assert tuple(summary) == (0, None, None, None)


def test_profile_and_parity_on_empty_tables(spark):
    from cohortmart.operators import audits, reports
    layers = Layers(raw_frames(spark))
    profile = [tuple(r) for r in reports.dataset_profile(layers.stg_online_sales, layers.stg_marketing_spend)
               .collect()]
    assert profile == [(None, None, 0, 0, 0, 0, 0)]
    parity = [tuple(r) for r in audits.check_row_count_parity(layers.raw, layers.staging).collect()]
    assert parity == [(n, 0, 0, 0, "PASS") for n in
                      ["customer_data", "discount_coupon", "marketing_spend", "online_sales", "tax_amount"]]
