"""The clean tables every query starts from, built once per dataset.

``RatingData.of(spark, data_dir)`` runs the ingest and split jobs the first
time a session asks for a clean table of a data folder (or when its raw
files change) and then serves the written tables: M (clean modelling ratings), H (clean
holdout with ``warm``), V (its warm rows), train and test. Reading the
written Parquet tables back gives later queries column pruning, filter
pushdown and measured sizes, and cuts the lineage to the raw files.
"""

from __future__ import annotations

import hashlib
import threading
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators import ingest, split
from ratecraft.operators.profile import mean_rating
from ratecraft.plans.workspace import Workspace
from ratecraft.session import small_scans
from ratecraft.sources import files_stamp, read_feed, read_raw_ratings, table_path

MODELLING = "modelling_ratings"
HOLDOUT = "holdout_ratings"
FEED = "rating_feed"
FEED_REPLAY = "rating_feed_replay"

_lock = threading.RLock()
_instances: dict[tuple, "RatingData"] = {}


class RatingData:
    """Clean tables of one raw data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, version: str):
        self.spark = spark
        self.version = version   # changes with the raw files
        self.data_dir = data_dir
        self.ws = Workspace(spark, data_dir)
        self._built = False

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "RatingData":
        stamp = tuple(files_stamp(spark, table_path(data_dir, t))
                      for t in (MODELLING, HOLDOUT))
        key = (id(spark._jsparkSession), data_dir.rstrip("/"), stamp)
        with _lock:
            inst = _instances.get(key)
            if inst is None:
                inst = cls(spark, data_dir, hashlib.sha256(repr(stamp).encode()).hexdigest()[:16])
                _instances[key] = inst
        return inst

    # Raw inputs, read with the declared schemas.
    def raw_modelling(self) -> DataFrame:
        return read_raw_ratings(self.spark, table_path(self.data_dir, MODELLING))

    def raw_holdout(self) -> DataFrame:
        return read_raw_ratings(self.spark, table_path(self.data_dir, HOLDOUT))

    def raw_feed(self) -> DataFrame:
        return read_feed(self.spark, table_path(self.data_dir, FEED))

    def build(self) -> None:
        """Write M, H, the quarantine, train and test (once per instance)."""
        if self._built:
            return
        with _lock:
            if self._built:
                return
            run_ingest(self)
            run_split(self)
            self._built = True

    def _table(self, name: str) -> DataFrame:
        self.build()
        return self.ws.read(name)

    @property
    def m(self) -> DataFrame:
        return self._table("clean_ratings")

    @property
    def h(self) -> DataFrame:
        return self._table("clean_holdout")

    @property
    def v(self) -> DataFrame:
        return ingest.validation_set(self.h)

    @property
    def quarantine(self) -> DataFrame:
        return self._table("quarantine")

    @property
    def train(self) -> DataFrame:
        return self._table("train")

    @property
    def test(self) -> DataFrame:
        return self._table("test")

    @property
    def dropped(self) -> DataFrame:
        return self._table("dropped")

    @cached_property
    def mu_train(self) -> float:
        return mean_rating(self.train)

    @cached_property
    def mu_m(self) -> float:
        return mean_rating(self.m)


def run_ingest(data: RatingData) -> None:
    """Clean both exports, quarantine rejected rows and write the tables."""
    ws = data.ws
    raw_m = data.raw_modelling()
    raw_h = data.raw_holdout()
    # Whole rows are sorted before their shuffle to drop repeated ratings.
    with small_scans(data.spark):
        ws.write(ingest.clean_ratings(raw_m), "clean_ratings")
        m = ws.read("clean_ratings")
        ws.write(ingest.clean_holdout(raw_h, m), "clean_holdout")
    ws.write(ingest.quarantine(raw_m, MODELLING).unionByName(ingest.quarantine(raw_h, HOLDOUT)),
             "quarantine")


def run_split(data: RatingData) -> None:
    """Split M into train and held-out rows; keep warm held-out rows as test."""
    ws = data.ws
    parts = split.holdout_split(ws.read("clean_ratings"))
    ws.write(split.train_rows(parts), "train")
    train = ws.read("train")
    held = split.held_out_rows(parts).select("user_id", "movie_id", "rating")
    ws.write(split.warm_start_filter(held, train), "test")
    test = ws.read("test")
    ws.write(held.join(test.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti"),
             "dropped")


def split_sizes(data: RatingData) -> DataFrame:
    """Rows, users and movies of train, test and the dropped held-out rows."""
    def sizes(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.lit(name).alias("split"), F.count("*").alias("n_rows"),
                      F.count_distinct("user_id").alias("n_users"),
                      F.count_distinct("movie_id").alias("n_movies"))
    return (sizes(data.train, "train").unionByName(sizes(data.test, "test"))
            .unionByName(sizes(data.dropped, "dropped")))
