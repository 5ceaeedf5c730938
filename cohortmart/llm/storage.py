"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of a few numbers each that every executor can hold, about 100 MB at most.
SENT_WHOLE_ROWS = 1_000_000


_folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A new path below `spark.checkpoint.dir`, removed when the application ends.

    Only a local session without that setting gets a temporary folder; a cluster must name a shared one.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = tempfile.mkdtemp(prefix="checkpoints-")
        spark.conf.set("spark.checkpoint.dir", base)
    path = f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(jvm_path)
    files.deleteOnExit(jvm_path)
    return path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written as Parquet and read back: cuts the lineage, and a lost executor loses nothing of it."""
    folder = new_folder(df.sparkSession, purpose)
    df.write.parquet(f"{folder}/table")
    table = df.sparkSession.read.schema(df.schema).parquet(f"{folder}/table")
    _folders[table] = folder
    return table


def discard(table: DataFrame) -> None:
    """Deletes the files of a table that `stored` returned, once nothing will read it again."""
    path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
    path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def stored_side(df: DataFrame, purpose: str) -> DataFrame:
    """The stored `df` as one side of a join, for rows of a few numbers each.

    Its rows are counted first: up to `SENT_WHOLE_ROWS` go to every executor, so that the other side needs no shuffle.
    Beyond that Spark plans an ordinary join.
    """
    table = stored(df, purpose)
    return F.broadcast(table) if table.count() <= SENT_WHOLE_ROWS else table
