"""Where a dataset's derived tables live, and how they are written.

Each raw data folder gets its own folder under the session's output root
(see ``ratecraft.session``). Tables are Parquet folders written with
``mode('overwrite')``, so a rerun replaces a table instead of appending to
it, and a job restarted after a stop rewrites the same tables.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession

from ratecraft.session import output_root


def dataset_key(data_dir: str) -> str:
    """A stable folder name for a raw data folder."""
    norm = data_dir.rstrip("/")
    base = re.sub(r"[^A-Za-z0-9._-]", "_", os.path.basename(norm)) or "data"
    return f"{base}-{hashlib.sha1(norm.encode()).hexdigest()[:12]}"


class Workspace:
    """Named tables of one dataset under the output root."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.root = f"{(root or output_root(spark)).rstrip('/')}/{dataset_key(data_dir)}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as table ``name``, replacing it; returns the path."""
        path = self.path(name)
        writer = df.write.mode("overwrite").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        """True when table ``name`` holds committed data files or partitions.

        Committed output only appears at job commit, so any visible entry
        not starting with '_' or '.' belongs to a complete write.
        """
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            return False
        return any(not st.getPath().getName().startswith(("_", "."))
                   for st in fs.listStatus(p))

    def upsert_rows(self, df: DataFrame, name: str, key: str) -> str:
        """Write or replace the rows of ``df`` keyed by ``key`` in table ``name``.

        The table is partitioned by ``key`` and written with dynamic partition
        overwrite, so only the partitions of the given keys are replaced and a
        repeated write leaves one copy.
        """
        path = self.path(name)
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(key).parquet(path))
        return path
