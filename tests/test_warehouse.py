"""The versioned warehouse, its SQL views and the tables that jobs share. Rows are made up for the tests."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cohortmart import jobs
from cohortmart.plans.build import KPI_NAMES
from cohortmart.plans.kpi_views import KPI_VIEWS
from cohortmart.plans.refresh import publish_kpi_views
from cohortmart.sources.warehouse import Warehouse
from tests.conftest import assert_same_rows, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_views_give_the_kpis(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    counts = {r.view_name: r.row_count for r in jobs.publish_kpi_views(spark, tables).collect()}
    assert list(counts) == list(KPI_VIEWS) == [f"vw_{n}" for n in KPI_NAMES]
    for name in KPI_NAMES:
        want, got = getattr(jobs, name)(spark, tables), spark.table(f"vw_{name}")
        assert got.dtypes == want.dtypes, name
        assert_same_rows(rows_of_spark(got), rows_of_spark(want))
        assert counts[f"vw_{name}"] == want.count()


def test_another_session_reads_views_before_and_after_a_rebuild(spark, scratch_dir, data_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    built = jobs.stored_layers(spark, f"{data_dir}/sf0.001")
    orders = built.fact_orders
    wh.replace("mart", "fact_orders", orders)
    wh.replace("mart", "fact_marketing_daily", built.fact_marketing_daily)
    publish_kpi_views(wh)
    other = spark.newSession()
    before = {v: other.table(v).count() for v in KPI_VIEWS}
    assert before["vw_customer_lifetime_stats"] > 100
    wh.replace("mart", "fact_orders", orders.filter("transaction_date < '2019-03-01'"))
    after = {v: other.table(v).count() for v in KPI_VIEWS}
    assert after["vw_cohort_retention_rates"] == 3 and after["vw_exec_kpis"] == 1
    assert 0 < after["vw_customer_lifetime_stats"] < before["vw_customer_lifetime_stats"]


def test_failed_write_leaves_the_old_table(spark, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    with pytest.raises(FileNotFoundError):
        wh.table("raw", "t")
    wh.replace("raw", "t", spark.range(3))
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("broken row"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(PySparkException):
        wh.replace("raw", "t", broken)
    assert wh.table("raw", "t").count() == spark.table("raw.t").count() == 3
    reader = wh.table("raw", "t")
    for n in (4, 5):
        wh.replace("raw", "t", wh.table("raw", "t").unionAll(spark.range(1)))
        assert spark.table("raw.t").count() == Warehouse(spark, f"{scratch_dir}/wh").table("raw", "t").count() == n
        assert n > 4 or reader.count() == 3  # a query over the version before can still end
    assert len(os.listdir(f"{scratch_dir}/wh/raw/t")) <= 3


def test_jobs_store_only_what_they_read_and_show_the_folder_asked_for(spark, scratch_dir, data_dir):
    first, second = f"{data_dir}/sf0.001", f"{scratch_dir}/shop"
    os.makedirs(second)
    for table in ("online_sales", "customer_data", "discount_coupon", "tax_amount", "marketing_spend"):
        spark.read.parquet(f"{first}/{table}.parquet").limit(5).write.parquet(f"{second}/{table}.parquet")
    assert jobs.stg_tax_amount(spark, second).count() == 5
    built = jobs.stored_layers(spark, second).warehouse
    assert built.exists("staging", "stg_tax_amount") and not built.exists("staging", "stg_online_sales")
    assert spark.table("staging.stg_tax_amount").count() == 5
    assert jobs.stg_tax_amount(spark, first).count() == spark.table("staging.stg_tax_amount").count() == 20
    jobs.stg_tax_amount(spark, second)
    assert spark.table("staging.stg_tax_amount").count() == 5
    spark.read.parquet(f"{first}/tax_amount.parquet").write.mode("overwrite").parquet(f"{second}/tax_amount.parquet")
    assert jobs.stg_tax_amount(spark, second).count() == 20  # changed files are staged anew


def test_tables_are_stored_with_the_denser_compression(spark, scratch_dir):
    stored = Warehouse(spark, scratch_dir).replace("staging", "packed_rows", spark.range(10))
    assert stored.inputFiles() and all(f.endswith(".zstd.parquet") for f in stored.inputFiles())
