"""Session settings and the shared folders jobs write to.

Jobs write tables under an output root and cut lineage with reliable
checkpoints. Both live in shared storage on a cluster:

- the checkpoint folder is Spark's own ``spark.checkpoint.dir`` (or the
  one set with ``SparkContext.setCheckpointDir``);
- the output root is ``spark.ratecraft.output.dir`` when set, else a
  ``tables`` folder inside the checkpoint folder.

Only a local session that has neither may fall back to a fresh folder under
the machine's temporary directory.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_KEY = "spark.ratecraft.output.dir"

SMALL_SCAN = "32m"
ROWS_TO_SEND = 2_000_000     # about 120 MB in each executor

# Settings a job over skewed rating data wants: adaptive execution re-plans
# joins from measured sizes (a broadcast only when the built side is proven
# small), splits skewed shuffle partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "ratecraft",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Set the runtime-changeable recommended settings on a live session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    A local session without one gets a new folder under the temporary
    directory; a cluster session without one is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratecraft-ckpt-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    root = checkpoint_dir(spark).rstrip("/") + "/tables"
    spark.conf.set(OUTPUT_DIR_KEY, root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


@contextmanager
def small_scans(spark: SparkSession, size: str = SMALL_SCAN) -> Iterator[None]:
    """Read files in small pieces inside this block, so that a task can sort all its rows in memory."""
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, size)
    try:
        yield
    finally:
        spark.conf.set(key, before)


_temporary: ContextVar[list[str] | None] = ContextVar("temporary tables", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``stored`` writes inside this block at its end.

    Results that are still to be computed from them must be written before.
    """
    made: list[str] = []
    token = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(token)
        for folder in made:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh folder in shared storage and read it back.

    Adaptive execution splits the hot key of a join only when both sides are
    shuffled for it. An aggregate on the join key is already partitioned by it
    and prevents that; the same table read back does not.
    """
    path = scratch_path(df.sparkSession, name)
    if (made := _temporary.get()) is not None:
        made.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_beside(df: DataFrame, name: str) -> DataFrame:
    """``stored`` for a table with one short row per movie, which ratings are joined with.

    Up to ``ROWS_TO_SEND`` counted rows go to every task, so that the ratings need no shuffle
    for the join. Longer tables, and sessions that forbid broadcasts, leave the join to adaptive execution.
    """
    table = stored(df, name)
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-") or table.count() > ROWS_TO_SEND:
        return table
    return F.broadcast(table)
