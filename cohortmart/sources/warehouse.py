"""The layered warehouse: raw, staging and mart databases over versioned Parquet folders.

Each write of a table makes a new folder `<root>/<layer>/<name>/version=<n>`. It counts once Spark has finished it, so a
failed write leaves the version before it in place. `<layer>.<name>` in the catalog is a view of the newest version:
SQL clients read `mart.fact_orders` directly, and every session sees a new version from its next query on. On a cluster
the root is shared storage; `default_root` takes it from the session's checkpoint folder, which the cluster names.
"""

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("raw", "staging", "mart")


def default_root(spark: SparkSession, tag: str = "") -> str:
    """A warehouse folder under the session's checkpoint folder (or its SQL warehouse folder)."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    base = base.rstrip("/")
    if not tag:
        return f"{base}/cohortmart"
    slug = os.path.basename(tag.rstrip("/")) or "tables"
    digest = hashlib.sha1(tag.encode("utf-8")).hexdigest()[:8]
    return f"{base}/cohortmart/{slug}-{digest}"


class Warehouse:
    """Tables of the three layers under one root, replaced whole on each write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written = {}  # folder of a table -> versions that this object wrote

    def _list(self, pattern: str) -> list:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(pattern)
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path)
        return [status.getPath().toString() for status in found or []]

    def _versions(self, layer: str, name: str, finished: str = "/_SUCCESS") -> list:
        paths = self._list(f"{self.root}/{layer}/{name}/version=*{finished}")
        return sorted(int(p.removesuffix(finished).rpartition("version=")[2]) for p in paths)

    def exists(self, layer: str, name: str) -> bool:
        return bool(self._versions(layer, name))

    def path(self, layer: str, name: str) -> str:
        """The folder of the newest finished version."""
        versions = self._versions(layer, name)
        if not versions:
            raise FileNotFoundError(f"{layer}.{name} has never been written under {self.root}")
        return f"{self.root}/{layer}/{name}/version={versions[-1]}"

    def create_layers(self) -> None:
        """Create the raw, staging and mart databases if absent."""
        for layer in LAYERS:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")

    def register(self, layer: str, name: str) -> None:
        """Let the catalog name `<layer>.<name>` show the newest version under this root."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS SELECT * FROM parquet.`{self.path(layer, name)}`")

    def replace(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as the new content of `<layer>.<name>`, show it, and return the stored table.

        The version before stays for queries that are still reading it; older ones that this object wrote are deleted.
        """
        folder = f"{self.root}/{layer}/{name}"
        version = max(self._versions(layer, name, finished=""), default=0) + 1
        df.write.parquet(f"{folder}/version={version}", compression="zstd")
        self.register(layer, name)
        written = self._written.setdefault(folder, [])
        written.append(version)
        while len(written) > 2:
            old = self.spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/version={written.pop(0)}")
            old.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(old, True)
        return self.table(layer, name)

    def table(self, layer: str, name: str) -> DataFrame:
        """The stored table, read fresh from its newest version."""
        return self.spark.read.parquet(self.path(layer, name))

    def tables(self, layer: str, names) -> dict:
        return {n: self.table(layer, n) for n in names}
