"""Every audit check fails on a defect planted for it, with the planted count; KPIs agree with each other."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from cohortmart import jobs
from cohortmart.operators import audits, kpis
from cohortmart.plans.build import Layers, MartKpis
from tests.fixtures import golden


@pytest.fixture(scope="module")
def clean(spark):
    layers = Layers(golden(spark))
    return layers.raw, layers.staging, {n: df.cache() for n, df in layers.mart.items()}


def failing(audit_df):
    return {r.check_name: r.failing for r in audit_df.collect() if r.check_status == "FAIL"}


def test_clean_fixture_fails_only_on_spend_without_sales(clean):
    raw, stg, mart = clean
    assert failing(audits.data_quality_audit(raw, stg, mart)) == {
        "fact_marketing_daily: spend_date missing in dim_date": 2}


def test_each_check_fails_on_its_own_defect(spark, clean):
    raw, stg, mart = clean
    m = dict(mart)
    lines, orders, daily = m["fact_sales_line"], m["fact_orders"], m["fact_marketing_daily"]
    stg2 = {
        "stg_online_sales": stg["stg_online_sales"].limit(7),                     # 1 row dropped
        "stg_customer_data": stg["stg_customer_data"].unionAll(stg["stg_customer_data"].limit(2)),
        "stg_discount_coupon": stg["stg_discount_coupon"].limit(0),               # 3 rows dropped
        "stg_tax_amount": stg["stg_tax_amount"].unionAll(stg["stg_tax_amount"]).unionAll(stg["stg_tax_amount"]),
        "stg_marketing_spend": stg["stg_marketing_spend"].unionAll(stg["stg_marketing_spend"]),  # 3 repeated
    }
    bumped = orders.withColumn("order_revenue", F.when(F.col("transaction_id") == "O6", F.col("order_revenue")
                                                       + F.lit(D("0.01"))).otherwise(F.col("order_revenue")))
    m["fact_orders"] = (bumped.unionAll(bumped.filter("transaction_id = 'O1'"))
                        .unionAll(bumped.filter("transaction_id IN ('O5', 'O5')"))
                        .withColumn("order_revenue", F.when(F.col("transaction_id") == "O3", -F.col("order_revenue"))
                                    .otherwise(F.col("order_revenue"))))
    m["dim_product"] = m["dim_product"].filter("product_sku <> 'C'")                  # 1 line orphaned
    m["dim_date"] = m["dim_date"].filter("date <> DATE'2019-04-01'")                  # 1 line, 1 order orphaned
    m["dim_customer"] = (m["dim_customer"].filter("customer_id <> '11'")             # O5 twice and O6 orphaned
                         .unionAll(m["dim_customer"].filter("customer_id = '9'"))
                         .unionAll(m["dim_customer"].filter("customer_id = '9'")))    # one id repeated twice
    m["fact_sales_line"] = (lines
                            .withColumn("transaction_id", F.when(F.col("product_sku") == "C", None)
                                        .otherwise(F.col("transaction_id")))
                            .withColumn("quantity", F.when(F.col("transaction_id") == "O2", 0)
                                        .otherwise(F.col("quantity")))
                            .withColumn("avg_price", F.when(F.col("transaction_id") == "O5", -F.col("avg_price"))
                                        .otherwise(F.col("avg_price")))
                            .withColumn("invoice_value", F.when(F.col("transaction_id").isin("O1", "O4"),
                                                                -F.col("invoice_value"))
                                        .otherwise(F.col("invoice_value")))
                            .withColumn("discount_rate_applied", F.when(F.col("transaction_id") == "O6",
                                                                        F.lit(D("1.5000")))
                                        .otherwise(F.col("discount_rate_applied")))
                            .unionAll(lines.filter("transaction_id = 'O4'"))
                            .unionAll(lines.filter("transaction_id = 'O1' AND product_sku = 'A'")
                                      .withColumn("product_sku", F.lit(None).cast("string"))))
    m["fact_marketing_daily"] = (daily.filter("NOT (spend_date = DATE'2019-02-10' AND channel = 'Online')")
                                 .unionAll(daily.filter("spend_date = DATE'2019-01-05'")
                                           .withColumn("channel", F.lit("Radio")))
                                 .unionAll(daily.filter("spend_date = DATE'2019-03-01' AND channel = 'Offline'"))
                                 .withColumn("spend", F.when(F.col("channel") == "Radio", -F.col("spend"))
                                             .otherwise(F.col("spend"))))
    got = failing(audits.data_quality_audit(raw, stg2, m))
    assert got == {
        "online_sales": 1, "customer_data": 2, "discount_coupon": 3, "tax_amount": 4, "marketing_spend": 3,
        "order_reconciliation": 4,
        "fact_sales_line: product_sku missing in dim_product": 1,
        "fact_sales_line: transaction_date missing in dim_date": 1,
        "fact_orders: customer_id missing in dim_customer (non-conflicted)": 3,
        "fact_orders: transaction_date missing in dim_date": 1,
        "fact_marketing_daily: spend_date missing in dim_date": 3,
        "fact_sales_line: NULL transaction_id": 1,
        "fact_sales_line: NULL product_sku": 1,
        "fact_sales_line: duplicate (transaction_id, product_sku)": 2,
        "fact_orders: duplicate transaction_id": 2,
        "fact_marketing_daily: duplicate (spend_date, channel)": 2,
        "dim_customer: duplicate customer_id": 1,
        "fact_sales_line: invoice_value < 0": 4,
        "fact_sales_line: quantity <= 0": 1,
        "fact_sales_line: avg_price < 0": 1,
        "fact_sales_line: discount_rate_applied outside [0, 1]": 1,
        "fact_orders: order_revenue < 0": 1,
        "fact_marketing_daily: spend < 0": 2,
        "fact_marketing_daily: spend_date missing Online or Offline": 2,
        "fact_marketing_daily: unknown channel value": 2,
    }


def test_revenue_agrees_across_kpis(spark, data_dir):
    mart = jobs.stored_layers(spark, f"{data_dir}/sf0.001").mart
    orders = mart["fact_orders"].filter(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    k = MartKpis(orders, mart["fact_marketing_daily"])
    total = k.exec_kpis.collect()[0].total_revenue
    assert k.customer_lifetime_stats.agg(F.sum("lifetime_revenue")).first()[0] == total
    assert k.repeat_revenue_split.agg(F.sum("revenue")).first()[0] == total
    assert k.customer_order_buckets.agg(F.sum("revenue")).first()[0] == total
    assert k.monthly_revenue_new_vs_existing.agg(F.sum("revenue")).first()[0] == total
    assert k.marketing_summary.collect()[0].total_revenue == total
    rates = k.cohort_retention_rates.filter("month_index = 0").select("retention_pct").distinct().collect()
    assert [r[0] for r in rates] == [D("100.00")]
