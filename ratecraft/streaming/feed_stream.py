"""Rating-feed stream: exactly-once event table and tables derived from it.

The feed is read with ``readStream`` and each micro-batch is merged into
keyed tables with ``foreachBatch``. Plain appends cannot be exact here:
copies of one event may arrive in different batches and in any order, and
the kept copy is the earliest *received*, not the first to arrive. So the
job keeps an events table with one row per ``event_id`` (the kept copy so
far) and, per batch:

1. merges the batch's copies with the stored copies of the same event ids
   and keeps the least by the dedupe order -- the reduction is associative
   and idempotent, so any batching, order or replay gives the same table;
2. recomputes the derived rows of every key the batch touched (the pairs,
   movies or days of the old and new kept copies) from the valid kept
   events of those keys, and for the current ratings also from the base
   table M. Each derived table has its own copy of the valid kept events,
   bucketed by the same key, so a batch reads only the buckets it touches
   instead of every event seen so far.

All tables of a job switch to their new version in one step at the end of a
batch (``VersionedTables``). A batch that fails anywhere before it has changed
nothing, and progress lives in the stream's checkpoint, so its replay neither
loses nor repeats an effect. The number of buckets is stored with the tables;
a job started with another number first deals all tables out anew.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.functions import first_per_key
from ratecraft.operators.bias import BiasModel
from ratecraft.operators.feed import (
    LATE_AFTER_SECONDS,
    KEY,
    MERGED_COLUMNS,
    apply_feed,
    dedupe_order,
    is_valid_event,
    with_canonical_action,
)
from ratecraft.plans.workspace import Workspace
from ratecraft.session import stored
from ratecraft.sources import check_parquet_files
from ratecraft.sources.schema import FEED_COLUMNS, FEED_SCHEMA
from ratecraft.streaming.versions import VersionedTables

DEFAULT_BUCKETS = 16

EVENTS = "events"
SOURCE_FILE = "source_file"

# Derived tables a stream can maintain besides its events table.
CURRENT_RATINGS = "current_ratings"
ITEM_STATS = "item_feed_stats"
DAILY_COUNTS = "daily_feed_counts"
DAILY_ERRORS = "daily_errors"


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """The feed folder (or a single file) as a stream with the declared schema.

    A file stream watches a folder; a single file is read as its folder with
    a file-name filter. Each row names its file, so that the job can refuse
    files with a missing or mistyped column, which the scan would fill with nulls.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        rows = reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    else:
        rows = reader.parquet(path)
    return rows.select(*FEED_COLUMNS, F.col("_metadata.file_path").alias(SOURCE_FILE))


def bucket_of(cols: Sequence[str], buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int")


def item_stats(events: DataFrame) -> DataFrame:
    """Per movie: rate and delete counts, mean rate rating, latest receipt."""
    return events.groupBy("movie_id").agg(
        F.sum(F.when(F.col("action") == "rate", 1).otherwise(0)).cast("bigint").alias("n_rate"),
        F.sum(F.when(F.col("action") == "delete", 1).otherwise(0)).cast("bigint")
        .alias("n_delete"),
        F.avg(F.when(F.col("action") == "rate", F.col("rating"))).alias("mean_rating"),
        F.max("received_at").alias("last_received_at"))


def utc_day(ts: str) -> F.Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def on_time(late_after: int = LATE_AFTER_SECONDS) -> F.Column:
    return (F.unix_seconds("received_at") - F.unix_seconds("rated_at")) <= late_after


def daily_counts(events: DataFrame) -> DataFrame:
    """Per UTC day of ``rated_at``: on-time rate and delete events."""
    timely = events.filter(on_time())
    return timely.groupBy(utc_day("rated_at").alias("day")).agg(
        F.sum(F.when(F.col("action") == "rate", 1).otherwise(0)).cast("bigint").alias("n_rate"),
        F.sum(F.when(F.col("action") == "delete", 1).otherwise(0)).cast("bigint")
        .alias("n_delete"))


def daily_errors(events: DataFrame, model: BiasModel) -> DataFrame:
    """Per ``day``: new ratings, those of an unknown user or movie, and the fitted model's error on them."""
    off = F.col("rating") - F.lit(model.mu) - F.coalesce("b_i", F.lit(0.0)) - F.coalesce("b_u", F.lit(0.0))
    return (events.filter("action = 'rate'").select("day", "user_id", "movie_id", "rating")
            .join(model.movie_effects.select("movie_id", "b_i"), "movie_id", "left")
            .join(model.user_effects.select("user_id", "b_u"), "user_id", "left")
            .select("day", off.alias("off"), (F.col("b_i").isNull() | F.col("b_u").isNull()).alias("cold"))
            .groupBy("day").agg(F.count("*").alias("n_rated"), F.count_if("cold").alias("n_cold"),
                                F.avg("off").alias("mean_error"), F.sqrt(F.avg(F.col("off") * F.col("off"))).alias("rmse")))


@dataclass(frozen=True)
class Derived:
    """A table with one row per ``key``, recomputed from the valid events of that key.

    A key ``day`` is the UTC day of the column ``time``.
    """
    key: tuple[str, ...]
    compute: Callable[["FeedStreamJob", DataFrame, DataFrame], DataFrame]   # job, events, keys
    time: str = "rated_at"


DERIVED = {
    CURRENT_RATINGS: Derived(tuple(KEY), lambda job, events, keys: apply_feed(
        job.base.join(keys, KEY, "left_semi"), events.select(*FEED_COLUMNS))),
    ITEM_STATS: Derived(("movie_id",), lambda job, events, keys: item_stats(events)),
    DAILY_COUNTS: Derived(("day",), lambda job, events, keys: daily_counts(events.drop("day"))),
    DAILY_ERRORS: Derived(("day",), lambda job, events, keys: daily_errors(events, job.model), "received_at"),
}


class FeedStreamJob:
    """Runs the feed stream and maintains its tables in ``ws`` under ``name``.

    ``derived`` lists the tables to maintain besides the events table:
    ``current_ratings`` (needs ``base``, the starting ratings M),
    ``item_feed_stats``, ``daily_feed_counts`` and ``daily_errors`` (needs
    ``model``, the fitted effects in service; the stream never changes them).
    """

    def __init__(self, ws: Workspace, name: str, derived: Sequence[str] = (),
                 base: DataFrame | None = None, buckets: int = DEFAULT_BUCKETS, model: BiasModel | None = None):
        if CURRENT_RATINGS in derived and base is None:
            raise ValueError("current_ratings needs the base ratings")
        if DAILY_ERRORS in derived and model is None:
            raise ValueError("daily_errors needs a fitted model")
        self.ws = ws
        self.spark = ws.spark
        self.name = name
        self.derived = tuple(derived)
        self.base = base
        self.model = model
        self.buckets = buckets
        self.tables = VersionedTables(ws.spark, ws.path(name))

    @property
    def checkpoint_location(self) -> str:
        return self.ws.path(f"{self.name}/_checkpoint")

    def events(self) -> DataFrame:
        """All kept copies so far, valid or not, with the action canonical."""
        return self._read(EVENTS, self.spark.createDataFrame([], FEED_SCHEMA))

    def valid_events(self) -> DataFrame:
        return self.events().filter(is_valid_event()).select(*FEED_COLUMNS)

    def read(self, what: str) -> DataFrame:
        """A derived table."""
        none = self.spark.createDataFrame([], FEED_SCHEMA).withColumn("day", utc_day(DERIVED[what].time))
        empty = DERIVED[what].compute(self, none, none.select(*DERIVED[what].key).limit(0))
        return self._read(what, empty)

    def _read(self, table: str, otherwise: DataFrame, buckets: Sequence[int] | None = None) -> DataFrame:
        found = self.tables.read(table, buckets)
        return otherwise.limit(0) if found is None else found

    def prepare(self) -> None:
        """Seed the current ratings on the first start, and take over a new number of buckets."""
        self.tables.reload()
        if self.tables.buckets not in (None, self.buckets):
            for table in list(self.tables.folders):
                if (rows := self.tables.read(table)) is not None:
                    self.tables.put(table, rows, bucket_of(self._key(table), self.buckets))
            self.tables.switch(self.buckets)
        if CURRENT_RATINGS in self.derived and not self.tables.exists(CURRENT_RATINGS):
            start = apply_feed(self.base, self.spark.createDataFrame([], FEED_SCHEMA))
            self.tables.put(CURRENT_RATINGS, start, bucket_of(KEY, self.buckets))
            self.tables.switch(self.buckets)

    def _key(self, table: str) -> Sequence[str]:
        return ("event_id",) if table == EVENTS else DERIVED[table.removesuffix("_events")].key

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into all tables and switch to their new version."""
        self.tables.reload()
        if SOURCE_FILE in batch.columns:
            files = [r[0] for r in batch.select(SOURCE_FILE).distinct().collect()]
            check_parquet_files(self.spark, files, FEED_SCHEMA)
        copies = stored(with_canonical_action(batch.select(*FEED_COLUMNS)), "feed-batch")
        buckets = self._touched(copies, ["event_id"])
        if not buckets:
            return
        ids = copies.select("event_id").distinct()
        old = self._read(EVENTS, copies, buckets).select(*FEED_COLUMNS)
        before = old.join(ids, "event_id", "left_semi")
        kept = first_per_key(before.unionByName(copies), ["event_id"], dedupe_order())
        # The old and the new kept copies of the batch's events; both decide which derived keys change.
        changed = stored(before.withColumn("is_new", F.lit(False)).unionByName(kept.withColumn("is_new", F.lit(True))),
                         "changed-events")
        new = changed.filter("is_new").select(*FEED_COLUMNS)
        self.tables.put(EVENTS, old.join(ids, "event_id", "left_anti").unionByName(new),
                        bucket_of(["event_id"], self.buckets), buckets)
        for what in self.derived:
            self._update(what, changed)
        self.tables.switch(self.buckets)

    def _touched(self, rows: DataFrame, key: Sequence[str]) -> list[int]:
        return [r[0] for r in rows.select(bucket_of(key, self.buckets)).distinct().collect()]

    def _update(self, what: str, changed: DataFrame) -> None:
        """Recompute the rows of a derived table whose keys occur in ``changed``."""
        key = list(DERIVED[what].key)
        changed = changed.withColumn("day", utc_day(DERIVED[what].time))
        bucket, index = bucket_of(key, self.buckets), f"{what}_events"
        keys = changed.select(*key).dropna().distinct()
        touched = self._touched(keys, key)
        fresh = changed.filter(F.col("is_new") & is_valid_event()).drop("is_new")
        others = self._read(index, fresh, touched).join(changed.select("event_id").distinct(), "event_id", "left_anti")
        self.tables.put(index, others.unionByName(fresh), bucket, touched)
        rows = DERIVED[what].compute(self, self._read(index, fresh, touched).join(keys, key, "left_semi"), keys)
        rest = self._read(what, rows, touched).join(keys, key, "left_anti")
        self.tables.put(what, rest.unionByName(rows), bucket, touched)

    def run(self, source: DataFrame, available_now: bool = True, timeout: float | None = None):
        """Start the stream; with ``available_now`` process what is there and stop."""
        self.prepare()
        writer = (source.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", self.checkpoint_location)
                  .queryName(f"{self.name.replace('/', '_')}_{uuid.uuid4().hex[:8]}"))
        if available_now:
            writer = writer.trigger(availableNow=True)
        query = writer.start()
        if available_now:
            query.awaitTermination(timeout)
        return query


def current_ratings(job: FeedStreamJob) -> DataFrame:
    return job.read(CURRENT_RATINGS).select(*MERGED_COLUMNS)
