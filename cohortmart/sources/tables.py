"""Reading the five raw tables from a folder of Parquet files."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmart.schemas import RAW_SCHEMAS

# Tables that grow with the business, and the column their under-split scans are spread by.
GROWING_TABLES = {"online_sales": "transaction_id"}


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the schema's columns in order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def spread(df: DataFrame, column: str) -> DataFrame:
    """Spread an under-split scan over the session's parallelism.

    A file written as one huge row group is read by a single task, which would
    then run all per-row cleaning and pricing alone. At cluster scale a table
    yields far more splits than cores and this is a no-op; only a scan with
    fewer partitions than the default parallelism pays one shuffle of the
    columns the query reads.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def files_digest(spark: SparkSession, folder: str) -> str:
    """A digest of the names, sizes and times of the raw tables' files: it changes whenever a table does."""
    found = []
    for name in RAW_SCHEMAS:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
        files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
        while files.hasNext():
            file = files.next()
            found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode("utf-8")).hexdigest()[:16]


def read_in_row_order(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table, conformed to its schema, with its rows in the order in which they are stored."""
    return conform(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"), RAW_SCHEMAS[name])


def read_raw_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table stored as `<folder>/<name>.parquet`, conformed to its fixed schema."""
    df = read_in_row_order(spark, folder, name)
    return spread(df, GROWING_TABLES[name]) if name in GROWING_TABLES else df


def read_raw_tables(spark: SparkSession, folder: str, names=None) -> dict:
    """The raw tables of a folder by name (all five by default)."""
    return {n: read_raw_table(spark, folder, n) for n in (names or RAW_SCHEMAS)}
