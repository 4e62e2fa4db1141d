"""Tables that a job changes together: a batch's changes become visible at once or not at all.

Every table is split into buckets. A change writes the buckets that it touches
into a new folder and leaves the old ones alone. A small version file lists the
folder of each bucket of each table; writing the next version file is the only
step that makes a batch's changes visible. A job that fails before it leaves
the last version as it was, and its replay starts from there.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSIONS = "_versions"


class VersionedTables:
    """Bucketed Parquet tables under ``root`` that switch to a new version together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.made: set[str] = set()     # folders that this object wrote
        self.last: set[str] = set()     # folders of the version before the current one
        self.reload()

    def _path(self, name: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")

    def _fs(self):
        return self._path("").getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def reload(self) -> None:
        """Go back to the latest whole version, dropping changes that were never switched to."""
        self.number, self.buckets, self.folders = 0, None, {}
        if not self._fs().exists(self._path(VERSIONS)):
            return
        names = [s.getPath().getName() for s in self._fs().listStatus(self._path(VERSIONS))]
        for name in sorted((n for n in names if n.endswith(".json") and n[0] != "."), reverse=True):
            self.number = max(self.number, int(name[:-5]))
            text = self.spark.read.text(f"{self.root}/{VERSIONS}/{name}", wholetext=True).first()
            try:
                version = json.loads(text[0]) if text else None
            except ValueError:          # its writer was stopped
                version = None
            if version:
                self.buckets = version["buckets"]
                self.folders = {t: {int(b): f for b, f in at.items()} for t, at in version["folders"].items()}
                return

    def exists(self, table: str) -> bool:
        return table in self.folders

    def read(self, table: str, buckets: Iterable[int] | None = None) -> DataFrame | None:
        """The table, or only some buckets of it; None if it has no rows there."""
        at = self.folders.get(table, {})
        chosen = sorted(at if buckets is None else at.keys() & set(buckets))
        if not chosen:
            return None
        return self.spark.read.parquet(*(f"{self.root}/{at[b]}/bucket={b}" for b in chosen))

    def put(self, table: str, content: DataFrame, key: F.Column, buckets: Iterable[int] | None = None) -> None:
        """Replace the given buckets of a table, or all, by ``content``; ``key`` gives each row's bucket."""
        folder = f"{table}-{uuid.uuid4().hex}"
        self.made.add(folder)
        content.withColumn("bucket", key).repartition("bucket").write.partitionBy("bucket").parquet(f"{self.root}/{folder}")
        written = [s.getPath().getName().partition("=") for s in self._fs().listStatus(self._path(folder))]
        kept = {} if buckets is None else {b: f for b, f in self.folders.get(table, {}).items() if b not in set(buckets)}
        self.folders = self.folders | {table: kept | {int(b): folder for name, _, b in written if name == "bucket"}}

    def switch(self, buckets: int) -> None:
        """Make all changes since the last version visible."""
        text = json.dumps({"buckets": buckets, "folders": self.folders})
        self.number += 1
        # Fails if another job has written this version in the meantime.
        out = self._fs().create(self._path(f"{VERSIONS}/{self.number:012d}.json"), False)
        out.write(bytearray(text.encode()))
        out.close()
        self.buckets = buckets
        used = {f for at in self.folders.values() for f in at.values()}
        # Readers of the version before may still be at work, so its folders stay until the next switch.
        for folder in self.made - used - self.last:
            self._fs().delete(self._path(folder), True)
            self.made.discard(folder)
        self.last = used
