"""Lazy construction of every layer from the five raw tables.

Nothing here runs a job except the size checks of the two lookup tables. Each
attribute is a DataFrame whose plan Catalyst optimises as a whole when an
action runs, so a KPI reads only the raw columns it needs.
"""

from functools import cached_property

from pyspark.sql import DataFrame

from cohortmart.operators import kpis, mart, staging


class Layers:
    """Staging and mart DataFrames derived from raw DataFrames."""

    def __init__(self, raw: dict):
        self.raw = raw

    # staging
    @cached_property
    def stg_online_sales(self) -> DataFrame:
        return staging.stg_online_sales(self.raw["online_sales"])

    @cached_property
    def stg_customer_data(self) -> DataFrame:
        return staging.stg_customer_data(self.raw["customer_data"])

    @cached_property
    def stg_discount_coupon(self) -> DataFrame:
        return staging.stg_discount_coupon(self.raw["discount_coupon"])

    @cached_property
    def stg_tax_amount(self) -> DataFrame:
        return staging.stg_tax_amount(self.raw["tax_amount"])

    @cached_property
    def stg_marketing_spend(self) -> DataFrame:
        return staging.stg_marketing_spend(self.raw["marketing_spend"])

    @property
    def staging(self) -> dict:
        return {n: getattr(self, n) for n in STAGING_TABLES}

    # mart
    @cached_property
    def dim_date(self) -> DataFrame:
        return mart.dim_date(self.stg_online_sales)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return mart.dim_customer(self.stg_customer_data)

    @cached_property
    def dim_product(self) -> DataFrame:
        return mart.dim_product(self.stg_online_sales)

    @cached_property
    def fact_sales_line(self) -> DataFrame:
        return mart.fact_sales_line(self.stg_online_sales, self.stg_tax_amount, self.stg_discount_coupon)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return mart.fact_orders(self.fact_sales_line)

    @cached_property
    def fact_marketing_daily(self) -> DataFrame:
        return mart.fact_marketing_daily(self.stg_marketing_spend)

    @property
    def mart(self) -> dict:
        return {n: getattr(self, n) for n in MART_TABLES}


class MartKpis:
    """The KPI chain over an order table and a daily spend table."""

    def __init__(self, fact_orders: DataFrame, fact_marketing_daily: DataFrame = None):
        self.fact_orders = fact_orders
        self.fact_marketing_daily = fact_marketing_daily

    @cached_property
    def clean_orders(self):
        return kpis.clean_orders(self.fact_orders)

    @cached_property
    def first_purchase(self):
        return kpis.first_purchase(self.fact_orders)

    @cached_property
    def monthly_revenue_new_vs_existing(self):
        return kpis.monthly_revenue_new_vs_existing(self.fact_orders)

    @cached_property
    def cohort_retention(self):
        return kpis.cohort_retention(self.fact_orders)

    @cached_property
    def cohort_retention_rates(self):
        return kpis.cohort_retention_rates(self.cohort_retention)

    @cached_property
    def exec_kpis(self):
        return kpis.exec_kpis(self.fact_orders)

    @cached_property
    def month1_retention_trend(self):
        return kpis.month1_retention_trend(self.cohort_retention_rates)

    @cached_property
    def monthly_marketing_efficiency(self):
        return kpis.monthly_marketing_efficiency(self.fact_orders, self.fact_marketing_daily)

    @cached_property
    def marketing_summary(self):
        return kpis.marketing_summary(self.monthly_marketing_efficiency)

    @cached_property
    def month1_retention_summary(self):
        return kpis.month1_retention_summary(self.month1_retention_trend)

    @cached_property
    def customer_lifetime_stats(self):
        return kpis.customer_lifetime_stats(self.fact_orders)

    @cached_property
    def repeat_revenue_split(self):
        return kpis.repeat_revenue_split(self.customer_lifetime_stats)

    @cached_property
    def customer_order_buckets(self):
        return kpis.customer_order_buckets(self.customer_lifetime_stats)

    @cached_property
    def customer_repeat_summary(self):
        return kpis.customer_repeat_summary(self.customer_lifetime_stats)

    @cached_property
    def repeat_revenue_summary(self):
        return kpis.repeat_revenue_summary(self.customer_lifetime_stats)

    @cached_property
    def customer_avg_orders(self):
        return kpis.customer_avg_orders(self.customer_lifetime_stats)


STAGING_TABLES = ("stg_online_sales", "stg_customer_data", "stg_discount_coupon", "stg_tax_amount",
                  "stg_marketing_spend")
MART_TABLES = ("dim_date", "dim_customer", "dim_product", "fact_sales_line", "fact_orders", "fact_marketing_daily")

# The 14 KPIs published as views, in publishing order.
KPI_NAMES = (
    "monthly_revenue_new_vs_existing", "cohort_retention", "cohort_retention_rates", "exec_kpis",
    "month1_retention_trend", "monthly_marketing_efficiency", "marketing_summary", "month1_retention_summary",
    "customer_lifetime_stats", "repeat_revenue_split", "customer_order_buckets", "customer_repeat_summary",
    "repeat_revenue_summary", "customer_avg_orders",
)
