"""Full refresh of every layer from the five source files, and the views it publishes.

Order: create layers, load raw, write staging, build and key-check the mart
table by table, publish the 14 KPI views, run the audits. Each layer is built
from the stored layer below it, so lineage is cut at every layer and a lost
executor only recomputes from the last stored table. Broken keys are reported
with the table's row count, and the table keeps every row. A strict run stops
on one before it replaces any mart table or view.
"""

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmart.operators import audits, mart, staging
from cohortmart.operators.keys import enforce_primary_key, key_violations
from cohortmart.plans.kpi_views import KPI_VIEWS
from cohortmart.schemas import MART_KEYS, RAW_SCHEMAS, STAGING_OF
from cohortmart.sources.csv import load_source
from cohortmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGING_BUILDERS = {
    "stg_online_sales": staging.stg_online_sales,
    "stg_customer_data": staging.stg_customer_data,
    "stg_discount_coupon": staging.stg_discount_coupon,
    "stg_tax_amount": staging.stg_tax_amount,
    "stg_marketing_spend": staging.stg_marketing_spend,
}


def load_row_counts(raw: dict) -> DataFrame:
    """Rows per raw table, named 'raw.<table>', ordered by name."""
    frames = [df.agg(F.count("*").alias("row_count")).select(F.lit(f"raw.{n}").alias("table_name"), "row_count")
              for n, df in raw.items()]
    return reduce(DataFrame.unionByName, frames).orderBy("table_name")


def build_staging(raw: dict) -> dict:
    return {stg: STAGING_BUILDERS[stg](raw[name]) for name, stg in STAGING_OF.items()}


def mart_builders(stg: dict, built: dict) -> list:
    """(name, builder) in build order; `built` holds the tables built so far."""
    return [
        ("dim_date", lambda: mart.dim_date(stg["stg_online_sales"])),
        ("dim_customer", lambda: mart.dim_customer(stg["stg_customer_data"])),
        ("dim_product", lambda: mart.dim_product(stg["stg_online_sales"])),
        ("fact_sales_line", lambda: mart.fact_sales_line(stg["stg_online_sales"], stg["stg_tax_amount"],
                                                         stg["stg_discount_coupon"])),
        ("fact_orders", lambda: mart.fact_orders(built["fact_sales_line"])),
        ("fact_marketing_daily", lambda: mart.fact_marketing_daily(stg["stg_marketing_spend"])),
    ]


def publish_kpi_views(wh: Warehouse) -> DataFrame:
    """Publish the 14 KPI views in the catalog and report the rows a read of each gives.

    They read the mart by name, so any session that uses them sees the mart as it is then.
    """
    for table in ("fact_orders", "fact_marketing_daily"):
        wh.register("mart", table)
    for name, query in KPI_VIEWS.items():
        wh.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    counts = [wh.spark.table(v).agg(F.count("*").alias("row_count")).select(F.lit(v).alias("view_name"), "row_count")
              for v in KPI_VIEWS]
    return reduce(DataFrame.unionByName, counts)


def full_refresh(spark: SparkSession, sources: dict, wh: Warehouse, strict: bool = False) -> DataFrame:
    """Rebuild raw, staging and mart from the source files.

    Returns (table_name, row_count, key_violations) per table written; key_violations is NULL for tables without a key.
    With `strict` a broken key raises PrimaryKeyViolation, and mart and views keep their earlier contents.

    `sources` maps each raw table name to its file or folder of files.
    """
    wh.create_layers()
    # Loads and staging tables are independent of each other and run as concurrent jobs.
    with ThreadPoolExecutor(max_workers=4) as pool:
        loaded = list(pool.map(lambda name: load_source(spark, wh, name, sources[name]), RAW_SCHEMAS))
        raw = dict(zip(RAW_SCHEMAS, loaded))
        staged = build_staging(raw)
        stored = list(pool.map(lambda item: wh.replace("staging", *item), staged.items()))
        stg = dict(zip(staged, stored))
    layers = {}
    for name, build in mart_builders(stg, layers):
        layers[name] = build().checkpoint(eager=True) if strict else wh.replace("mart", name, build())
        if strict and name in MART_KEYS:
            enforce_primary_key(layers[name], name, MART_KEYS[name])
    if strict:
        layers = {name: wh.replace("mart", name, df) for name, df in layers.items()}
    publish_kpi_views(wh)
    audit = audits.data_quality_audit(raw, stg, layers)
    audit_path = f"{wh.root}/audit/data_quality_audit"
    audit.write.mode("overwrite").parquet(audit_path)
    failed = spark.read.parquet(audit_path).filter(F.col("check_status") == "FAIL").count()
    if failed:
        log.warning("data quality audit: %d of 25 checks FAIL (see %s)", failed, audit_path)
    tables = ({f"raw.{n}": wh.table("raw", n) for n in RAW_SCHEMAS}
              | {f"staging.{n}": wh.table("staging", n) for n in STAGING_OF.values()}
              | {f"mart.{n}": df for n, df in layers.items()})
    return table_report(tables)


def table_report(tables: dict) -> DataFrame:
    """Rows of each table, named by layer, and the key values that break its key (NULL without a key)."""
    def report(name, df):
        rows = df.agg(F.count("*").alias("row_count")).withColumn("table_name", F.lit(name))
        short = name.removeprefix("mart.")
        if short not in MART_KEYS:
            return rows.select("table_name", "row_count", F.lit(None).cast("bigint").alias("key_violations"))
        broken = (key_violations(df, short, MART_KEYS[short]).agg(F.count("*").alias("key_violations"))
                  .withColumn("table_name", F.lit(name)))
        return rows.join(broken, "table_name").select("table_name", "row_count", "key_violations")

    return reduce(DataFrame.unionByName, [report(*item) for item in tables.items()])
