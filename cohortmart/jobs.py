"""Runnable jobs: each takes a Spark session and a folder holding the five raw tables as Parquet.

Staging and mart tables are stored in one durable warehouse per state of the raw files (`default_root`). A job builds the
tables it reads, each from the stored table below it, unless an earlier job stored them, in this application or another.
So every KPI, report and audit scans the small order-level tables instead of pricing every sales line again.
"""

import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from cohortmart.operators import audits, baskets, customers, keys, mart, reports
from cohortmart.plans.build import MART_TABLES, STAGING_TABLES, Layers, MartKpis
from cohortmart.plans.refresh import STAGING_BUILDERS
from cohortmart.schemas import STAGING_OF
from cohortmart.sources.tables import files_digest, read_raw_table, read_raw_tables
from cohortmart.sources.warehouse import Warehouse, default_root

_LOCK = threading.RLock()

# Mart table -> the stored tables that its builder takes.
MART_INPUTS = {
    "dim_date": ["stg_online_sales"],
    "dim_customer": ["stg_customer_data"],
    "dim_product": ["stg_online_sales"],
    "fact_sales_line": ["stg_online_sales", "stg_tax_amount", "stg_discount_coupon"],
    "fact_orders": ["fact_sales_line"],
    "fact_marketing_daily": ["stg_marketing_spend"],
}


class StoredLayers:
    """Staging and mart tables of one raw folder, stored when they are first asked for."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark, self.tables_dir = spark, tables_dir
        self.warehouse = Warehouse(spark, f"{default_root(spark, tables_dir)}/{files_digest(spark, tables_dir)}")

    @property
    def raw(self) -> dict:
        return read_raw_tables(self.spark, self.tables_dir)

    def _store(self, name: str) -> None:
        if name in MART_TABLES:
            inputs = [self.warehouse.table(_layer(n), n) for n in MART_INPUTS[name]]
            self.warehouse.replace("mart", name, getattr(mart, name)(*inputs))
        else:
            source = next(raw for raw, staged in STAGING_OF.items() if staged == name)
            raw = read_raw_table(self.spark, self.tables_dir, source)
            self.warehouse.replace("staging", name, STAGING_BUILDERS[name](raw))

    def tables(self, names) -> dict:
        """Stored tables by name. Missing ones are built, with what they rest on, those that don't need each other at once."""
        with _LOCK:
            missing, rest = [], [n for n in names if not self.warehouse.exists(_layer(n), n)]
            while rest:
                missing.insert(0, rest)
                below = {i for n in rest for i in MART_INPUTS.get(n, [])}
                rest = sorted(n for n in below if not self.warehouse.exists(_layer(n), n))
            done = set()
            for step in missing:
                step = [n for n in step if n not in done]
                with ThreadPoolExecutor(max_workers=4) as pool:
                    list(pool.map(self._store, step))
                done |= set(step)
            return {n: self.warehouse.table(_layer(n), n) for n in names}

    @property
    def staging(self) -> dict:
        return self.tables(STAGING_TABLES)

    @property
    def mart(self) -> dict:
        return self.tables(MART_TABLES)

    def __getattr__(self, name):
        if name in STAGING_TABLES or name in MART_TABLES:
            return self.tables([name])[name]
        raise AttributeError(name)

    def kpis(self) -> MartKpis:
        return MartKpis(*self.tables(["fact_orders", "fact_marketing_daily"]).values())


def _layer(name: str) -> str:
    return "mart" if name in MART_TABLES else "staging"


def stored_layers(spark: SparkSession, tables_dir: str) -> StoredLayers:
    return StoredLayers(spark, tables_dir)


def layers_of(spark: SparkSession, tables_dir: str) -> Layers:
    """Lazy, unstored layers straight from the raw tables."""
    return Layers(read_raw_tables(spark, tables_dir))


def kpis_of(spark: SparkSession, tables_dir: str) -> MartKpis:
    return stored_layers(spark, tables_dir).kpis()


def warehouse_for(spark: SparkSession, tables_dir: str) -> Warehouse:
    """The warehouse of a folder, with every table in it."""
    built = stored_layers(spark, tables_dir)
    built.tables([*STAGING_TABLES, *MART_TABLES])
    return built.warehouse


def _write(spark, tables_dir, name) -> DataFrame:
    """Store a table if need be, show it in the catalog and return it."""
    built = stored_layers(spark, tables_dir)
    table = built.tables([name])[name]
    built.warehouse.register(_layer(name), name)
    return table


# staging
def stg_online_sales(spark, tables_dir):
    return _write(spark, tables_dir, "stg_online_sales")


def stg_customer_data(spark, tables_dir):
    return _write(spark, tables_dir, "stg_customer_data")


def stg_discount_coupon(spark, tables_dir):
    return _write(spark, tables_dir, "stg_discount_coupon")


def stg_tax_amount(spark, tables_dir):
    return _write(spark, tables_dir, "stg_tax_amount")


def stg_marketing_spend(spark, tables_dir):
    return _write(spark, tables_dir, "stg_marketing_spend")


# mart
def dim_date(spark, tables_dir):
    return _write(spark, tables_dir, "dim_date").orderBy("date")


def dim_customer(spark, tables_dir):
    return _write(spark, tables_dir, "dim_customer")


def dim_product(spark, tables_dir):
    return _write(spark, tables_dir, "dim_product")


def fact_sales_line(spark, tables_dir):
    return _write(spark, tables_dir, "fact_sales_line")


def fact_orders(spark, tables_dir):
    return _write(spark, tables_dir, "fact_orders")


def fact_marketing_daily(spark, tables_dir):
    return _write(spark, tables_dir, "fact_marketing_daily")


def primary_key_violations(spark, tables_dir):
    return keys.primary_key_violations(stored_layers(spark, tables_dir).mart)


# KPIs
def clean_orders(spark, tables_dir):
    return kpis_of(spark, tables_dir).clean_orders


def first_purchase(spark, tables_dir):
    return kpis_of(spark, tables_dir).first_purchase


def monthly_revenue_new_vs_existing(spark, tables_dir):
    return kpis_of(spark, tables_dir).monthly_revenue_new_vs_existing


def cohort_retention(spark, tables_dir):
    return kpis_of(spark, tables_dir).cohort_retention


def cohort_retention_rates(spark, tables_dir):
    return kpis_of(spark, tables_dir).cohort_retention_rates


def exec_kpis(spark, tables_dir):
    return kpis_of(spark, tables_dir).exec_kpis


def month1_retention_trend(spark, tables_dir):
    return kpis_of(spark, tables_dir).month1_retention_trend


def monthly_marketing_efficiency(spark, tables_dir):
    return kpis_of(spark, tables_dir).monthly_marketing_efficiency


def marketing_summary(spark, tables_dir):
    return kpis_of(spark, tables_dir).marketing_summary


def month1_retention_summary(spark, tables_dir):
    return kpis_of(spark, tables_dir).month1_retention_summary


def customer_lifetime_stats(spark, tables_dir):
    return kpis_of(spark, tables_dir).customer_lifetime_stats


def repeat_revenue_split(spark, tables_dir):
    return kpis_of(spark, tables_dir).repeat_revenue_split


def customer_order_buckets(spark, tables_dir):
    return kpis_of(spark, tables_dir).customer_order_buckets


def customer_repeat_summary(spark, tables_dir):
    return kpis_of(spark, tables_dir).customer_repeat_summary


def repeat_revenue_summary(spark, tables_dir):
    return kpis_of(spark, tables_dir).repeat_revenue_summary


def customer_avg_orders(spark, tables_dir):
    return kpis_of(spark, tables_dir).customer_avg_orders


# reports
def dataset_profile(spark, tables_dir):
    built = stored_layers(spark, tables_dir)
    return reports.dataset_profile(built.stg_online_sales, built.stg_marketing_spend)


def conflict_distribution(spark, tables_dir):
    return reports.conflict_distribution(stored_layers(spark, tables_dir).fact_orders)


def cohort_heatmap(spark, tables_dir):
    return reports.cohort_heatmap(kpis_of(spark, tables_dir).cohort_retention_rates)


def lifecycle_retention_curve(spark, tables_dir):
    return reports.lifecycle_retention_curve(kpis_of(spark, tables_dir).cohort_retention_rates)


def month1_retention_lift(spark, tables_dir):
    return reports.month1_retention_lift(kpis_of(spark, tables_dir).month1_retention_summary)


def revenue_by_product_category(spark, tables_dir):
    built = stored_layers(spark, tables_dir)
    return reports.revenue_by_product_category(built.fact_sales_line, built.dim_product)


def revenue_by_customer_location(spark, tables_dir):
    built = stored_layers(spark, tables_dir)
    return reports.revenue_by_customer_location(built.fact_orders, built.dim_customer)


def revenue_by_year_month(spark, tables_dir):
    built = stored_layers(spark, tables_dir)
    return reports.revenue_by_year_month(built.fact_orders, built.dim_date)


def spend_by_channel_month(spark, tables_dir):
    built = stored_layers(spark, tables_dir)
    return reports.spend_by_channel_month(built.fact_marketing_daily, built.dim_date)


# audits
def check_row_count_parity(spark, tables_dir):
    built = stored_layers(spark, tables_dir)
    return audits.check_row_count_parity(built.raw, built.staging)


def check_order_reconciliation(spark, tables_dir):
    built = stored_layers(spark, tables_dir)
    return audits.check_order_reconciliation(built.fact_sales_line, built.fact_orders)


def check_referential_integrity(spark, tables_dir):
    return audits.check_referential_integrity(stored_layers(spark, tables_dir).mart)


def check_keys(spark, tables_dir):
    return audits.check_keys(stored_layers(spark, tables_dir).mart)


def check_value_sanity(spark, tables_dir):
    return audits.check_value_sanity(stored_layers(spark, tables_dir).mart)


def check_marketing_completeness(spark, tables_dir):
    return audits.check_marketing_completeness(stored_layers(spark, tables_dir).fact_marketing_daily)


def data_quality_audit(spark, tables_dir):
    built = stored_layers(spark, tables_dir)
    return audits.data_quality_audit(built.raw, built.staging, built.mart)


# loading and refresh over the raw Parquet tables
def load_row_counts(spark, tables_dir):
    from cohortmart.plans.refresh import load_row_counts as counts
    return counts(read_raw_tables(spark, tables_dir))


def publish_kpi_views(spark, tables_dir):
    """Publish the 14 KPI views over the stored mart of the raw tables and count each view's rows."""
    from cohortmart.plans.refresh import publish_kpi_views as publish
    return publish(warehouse_for(spark, tables_dir))


# approximate KPIs and identity groups
def approx_monthly_active_customers(spark, tables_dir):
    from cohortmart.operators import approx
    return approx.approx_monthly_active_customers(stored_layers(spark, tables_dir).fact_orders)


def approx_cohort_retention(spark, tables_dir):
    from cohortmart.operators import approx
    return approx.approx_cohort_retention(stored_layers(spark, tables_dir).fact_orders)


def approx_exec_kpis(spark, tables_dir):
    from cohortmart.operators import approx
    return approx.approx_exec_kpis(stored_layers(spark, tables_dir).fact_orders)


def conflict_customer_groups(spark, tables_dir):
    from cohortmart.operators import identity
    return identity.conflict_customer_groups(stored_layers(spark, tables_dir).stg_online_sales)


# models
def customer_lifetime_value_model(spark, tables_dir):
    from cohortmart.operators import models
    m = stored_layers(spark, tables_dir).tables(["fact_orders", "dim_customer"])
    return models.customer_lifetime_value_model(m["fact_orders"], m["dim_customer"])


def churn_probability_model(spark, tables_dir):
    from cohortmart.operators import models
    m = stored_layers(spark, tables_dir).mart
    return models.churn_probability_model(m["fact_orders"], m["dim_customer"])


def marketing_attribution_model(spark, tables_dir):
    from cohortmart.operators import models
    m = stored_layers(spark, tables_dir).mart
    return models.marketing_attribution_model(m["fact_orders"], m["fact_marketing_daily"])


def cohort_revenue(spark, tables_dir):
    return reports.cohort_revenue(stored_layers(spark, tables_dir).fact_orders)


def coupon_discount_by_month(spark, tables_dir):
    return reports.coupon_discount_by_month(stored_layers(spark, tables_dir).fact_sales_line)


# customers and products
def repeat_purchase_timing(spark, tables_dir):
    return customers.repeat_purchase_timing(stored_layers(spark, tables_dir).fact_orders)


def customer_rfm_scores(spark, tables_dir):
    return customers.customer_rfm_scores(stored_layers(spark, tables_dir).fact_orders)


def revenue_change_bridge(spark, tables_dir):
    return customers.revenue_change_bridge(stored_layers(spark, tables_dir).fact_orders)


def customer_reactivation(spark, tables_dir):
    return customers.customer_reactivation(stored_layers(spark, tables_dir).fact_orders)


def product_affinity(spark, tables_dir):
    built = stored_layers(spark, tables_dir)
    return baskets.product_affinity(built.fact_sales_line, built.fact_orders)


def product_recommendations(spark, tables_dir):
    built = stored_layers(spark, tables_dir)
    return baskets.product_recommendations(built.fact_sales_line, built.fact_orders)


def mart_quarantine_build(spark, tables_dir):
    """A mart apart from the others in which all keys hold, with the rows that break one in quarantine."""
    from cohortmart.plans.quarantine import quarantine_build
    built = stored_layers(spark, tables_dir)
    return quarantine_build(built.mart, Warehouse(spark, f"{built.warehouse.root}/checked"))
