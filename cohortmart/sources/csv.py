"""Loading the five comma-separated source files into the raw layer.

Fields bind by position to a fixed schema (the header row is skipped, never
used for names or types). A field that does not fit its type fails the whole
load. Files are read line by line, so a large file splits across many tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortmart.schemas import RAW_SCHEMAS
from cohortmart.sources.warehouse import Warehouse

CSV_OPTIONS = {
    "header": "true",          # skip the header row; a byte-order mark in it is harmless
    "enforceSchema": "true",   # bind by position, not by header name
    "mode": "FAILFAST",        # a malformed field fails the load instead of becoming NULL
    "quote": '"',
    "escape": '"',             # inner double quotes are doubled
    "encoding": "UTF-8",
    "multiLine": "false",      # one record per line keeps files splittable
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_source_csv(spark: SparkSession, path, name: str) -> DataFrame:
    """Read one source's file(s) with its fixed schema; empty text fields become NULL."""
    return blank_text_to_null(spark.read.schema(RAW_SCHEMAS[name]).options(**CSV_OPTIONS).csv(path), name)


def read_source_csv_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int = 1) -> DataFrame:
    """The same files read as a stream: each micro-batch takes the next arrived file(s), or with None all of them.

    Here a quoted empty text field stays an empty text; only a field with nothing in it is NULL.
    """
    reader = (spark.readStream.schema(RAW_SCHEMAS[name]).options(**CSV_OPTIONS)
              .option("nullValue", "\u0000"))  # stands for fields without content; the default would match "" as well
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.csv(folder)


def blank_text_to_null(df: DataFrame, name: str) -> DataFrame:
    schema = RAW_SCHEMAS[name]
    return df.select(*[
        F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields
    ])


def load_source(spark: SparkSession, warehouse: Warehouse, name: str, path) -> DataFrame:
    """Replace raw.<name> with the content of the file(s) at `path` and return the stored table.

    Every column is written, so every field is parsed: the load fails on a bad
    field even in columns later queries never read.
    """
    return warehouse.replace("raw", name, read_source_csv(spark, path, name))


def load_online_sales(spark, warehouse, path):
    return load_source(spark, warehouse, "online_sales", path)


def load_customer_data(spark, warehouse, path):
    return load_source(spark, warehouse, "customer_data", path)


def load_discount_coupon(spark, warehouse, path):
    return load_source(spark, warehouse, "discount_coupon", path)


def load_tax_amount(spark, warehouse, path):
    return load_source(spark, warehouse, "tax_amount", path)


def load_marketing_spend(spark, warehouse, path):
    return load_source(spark, warehouse, "marketing_spend", path)
