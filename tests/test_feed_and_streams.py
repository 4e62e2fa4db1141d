"""Feed dedupe and merge laws, and streams that match the batch result."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ratecraft.operators import feed, ingest
from ratecraft.plans.workspace import Workspace
from ratecraft.sources import read_feed, read_raw_ratings
from ratecraft.sources.schema import FEED_SCHEMA
from ratecraft.streaming import FeedStreamJob, feed_stream
from ratecraft.streaming.versions import VersionedTables
from ratecraft.streaming.feed_stream import (
    CURRENT_RATINGS,
    DAILY_COUNTS,
    ITEM_STATS,
    current_ratings,
    daily_counts,
    item_stats,
)

D = dt.datetime
BASE_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp"

# Made-up feed events: copies, odd spellings, late and invalid events.
EVENTS = [
    (1, 1, 10, "rate", 4.0, D(2012, 1, 1, 10), D(2012, 1, 1, 11)),
    (1, 1, 10, "rate", 4.0, D(2012, 1, 1, 10), D(2012, 1, 1, 15)),   # later copy
    (2, 1, 20, " DELETE ", None, D(2012, 1, 2), D(2012, 1, 2, 1)),
    (3, 2, 10, "RATE", 2.5, D(2011, 11, 1), D(2012, 1, 3)),          # late, older than base
    (4, 3, 30, "like", 3.0, D(2012, 1, 3), D(2012, 1, 3, 1)),        # unknown action
    (5, 3, 30, "rate", 3.7, D(2012, 1, 3), D(2012, 1, 3, 1)),        # invalid rating
    (6, 3, 30, "rate", 4.5, None, D(2012, 1, 3, 1)),                 # no event time
    (7, 4, 40, "rate", 1.0, D(2012, 1, 4), D(2012, 1, 4)),
    (8, 4, 40, "rate", 2.0, D(2012, 1, 4), D(2012, 1, 4, 2)),        # same time, later receipt
    (9, 5, 50, None, None, D(2012, 1, 5), D(2012, 1, 5)),            # null action
]
BASE = [(1, 10, 3.0, D(2010, 1, 1)), (1, 20, 5.0, D(2010, 1, 1)),
        (2, 10, 4.0, D(2011, 12, 1)), (6, 60, 3.0, None)]


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame(EVENTS, FEED_SCHEMA)


def test_dedupe_keeps_earliest_copy_and_canonical_action(events):
    rows = {r.event_id: r for r in feed.dedupe_feed(events).collect()}
    assert len(rows) == 9
    assert rows[1].received_at == D(2012, 1, 1, 11)
    assert rows[2].action == "delete" and rows[3].action == "rate" and rows[9].action is None


def test_merge_rules(spark, events):
    base = spark.createDataFrame(BASE, BASE_SCHEMA)
    cur = {(r.user_id, r.movie_id): r for r in
           feed.apply_feed(base, feed.dedupe_feed(events)).collect()}
    assert (1, 20) not in cur                              # deleted
    assert cur[(1, 10)].rating == 4.0 and cur[(1, 10)].source == "feed"
    assert cur[(2, 10)].rating == 4.0 and cur[(2, 10)].source == "base"  # late event loses
    assert cur[(4, 40)].rating == 2.0 and cur[(4, 40)].event_id == 8
    assert (3, 30) not in cur and (5, 50) not in cur
    assert cur[(6, 60)].source == "base" and cur[(6, 60)].event_id is None


def test_merge_is_idempotent_and_order_free(spark, events):
    base = spark.createDataFrame(BASE, BASE_SCHEMA)
    deduped = feed.dedupe_feed(events)
    once = feed.apply_feed(base, deduped)
    twice = feed.apply_feed(once, deduped)
    shuffled = feed.apply_feed(base, feed.dedupe_feed(events.orderBy(F.rand(5)).repartition(3)))
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert rows(once) == rows(twice) == rows(shuffled)


def test_late_events(events):
    late = feed.late_events(feed.dedupe_feed(events)).collect()
    assert [(r.event_id, r.delay_seconds) for r in late] == [(3, 63 * 86400)]


def _split_feed(spark, data_dir: str, parts: int) -> str:
    """Write the feed as several files in shuffled order for a streaming source."""
    src = read_feed(spark, f"{data_dir}/rating_feed.parquet")
    folder = tempfile.mkdtemp(prefix="ratecraft-feed-")
    shuffled = src.withColumn("_part", (F.rand(11) * parts).cast("int"))
    for i in range(parts):
        shuffled.filter(F.col("_part") == i).drop("_part").coalesce(1) \
            .write.parquet(os.path.join(folder, f"staging-{i}"))
    return folder


def _land(folder: str, i: int) -> None:
    """Move one staged part into the watched folder, as a new file arriving."""
    staged = os.path.join(folder, f"staging-{i}")
    watched = os.path.join(folder, "incoming")
    os.makedirs(watched, exist_ok=True)
    for name in os.listdir(staged):
        if name.endswith(".parquet"):
            os.rename(os.path.join(staged, name), os.path.join(watched, f"part-{i}.parquet"))


def test_streams_match_batch_across_batches_and_restarts(spark, sf0001):
    folder = _split_feed(spark, sf0001, 5)
    m = ingest.clean_ratings(read_raw_ratings(spark, f"{sf0001}/modelling_ratings.parquet"))
    ws = Workspace(spark, sf0001, root=tempfile.mkdtemp(prefix="ratecraft-ws-"))
    job = FeedStreamJob(ws, "stream", [CURRENT_RATINGS, ITEM_STATS, DAILY_COUNTS], base=m,
                        buckets=4)
    watched = os.path.join(folder, "incoming")
    for i in (3, 0):
        _land(folder, i)
    job.run(feed_stream(spark, watched, max_files_per_trigger=1))
    for i in (4, 1, 2):
        _land(folder, i)
    # A new job object over the same checkpoint and tables: a restart.
    again = FeedStreamJob(ws, "stream", [CURRENT_RATINGS, ITEM_STATS, DAILY_COUNTS], base=m,
                          buckets=4)
    again.run(feed_stream(spark, watched, max_files_per_trigger=1))

    deduped = feed.dedupe_feed(read_feed(spark, f"{sf0001}/rating_feed.parquet"))
    valid = feed.valid_events(deduped)
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert rows(again.valid_events()) == rows(valid)
    assert rows(current_ratings(again)) == rows(feed.apply_feed(m, deduped))
    assert rows(again.read(ITEM_STATS).select("movie_id", "n_rate", "n_delete", "mean_rating",
                                              "last_received_at")) == rows(item_stats(valid))
    assert rows(again.read(DAILY_COUNTS).select("day", "n_rate", "n_delete")) == \
        rows(daily_counts(valid))


def test_stream_clears_a_bucket_whose_rows_all_go(spark):
    # Made-up: one base rating that the feed deletes, in a table of many buckets.
    base = spark.createDataFrame([(1, 10, 3.0, D(2010, 1, 1))], BASE_SCHEMA)
    folder = tempfile.mkdtemp(prefix="ratecraft-one-")
    spark.createDataFrame([(1, 1, 10, "delete", None, D(2012, 1, 1), D(2012, 1, 1))],
                          FEED_SCHEMA).write.parquet(os.path.join(folder, "feed"))
    ws = Workspace(spark, folder, root=tempfile.mkdtemp(prefix="ratecraft-ws-"))
    job = FeedStreamJob(ws, "s", [CURRENT_RATINGS, ITEM_STATS], base=base, buckets=64)
    job.run(feed_stream(spark, os.path.join(folder, "feed")))
    assert current_ratings(job).count() == 0
    stats = job.read(ITEM_STATS).collect()
    assert [(r.movie_id, r.n_rate, r.n_delete) for r in stats] == [(10, 0, 1)]


def test_replaying_a_batch_changes_nothing(spark, events):
    base = spark.createDataFrame(BASE, BASE_SCHEMA)
    ws = Workspace(spark, "replay", root=tempfile.mkdtemp(prefix="ratecraft-ws-"))
    job = FeedStreamJob(ws, "s", [CURRENT_RATINGS, ITEM_STATS, DAILY_COUNTS], base=base,
                        buckets=8)
    job.prepare()
    job.process_batch(events.limit(5), 0)
    job.process_batch(events, 1)
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    first = [rows(current_ratings(job)), rows(job.read(ITEM_STATS)), rows(job.read(DAILY_COUNTS))]
    job.process_batch(events, 1)
    again = [rows(current_ratings(job)), rows(job.read(ITEM_STATS)), rows(job.read(DAILY_COUNTS))]
    assert first == again
    assert first[0] == rows(feed.apply_feed(base, feed.dedupe_feed(events)))


def _stream_tables(job):
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    return [rows(job.valid_events()), rows(current_ratings(job)), rows(job.read(ITEM_STATS).select(
        "movie_id", "n_rate", "n_delete", "mean_rating", "last_received_at")), rows(job.read(DAILY_COUNTS))]


def _batch_tables(spark, base, events):
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    deduped = feed.dedupe_feed(events)
    valid = feed.valid_events(deduped)
    return [rows(valid), rows(feed.apply_feed(base, deduped)), rows(item_stats(valid)), rows(daily_counts(valid))]


def test_a_failed_write_changes_nothing_and_its_replay_gives_the_batch_result(spark, events, monkeypatch):
    base = spark.createDataFrame(BASE, BASE_SCHEMA)
    root = tempfile.mkdtemp(prefix="ratecraft-ws-")
    make = lambda: FeedStreamJob(Workspace(spark, "fails", root=root), "s", [CURRENT_RATINGS, ITEM_STATS, DAILY_COUNTS],
                                 base=base, buckets=3)
    job = make()
    job.prepare()
    job.process_batch(events.limit(4), 0)
    first = _stream_tables(job)
    writes = 0
    for step in ("put", "switch"):
        whole = getattr(VersionedTables, step)
        for fails_at in range(7 if step == "put" else 1):
            calls = []

            def broken(self, *args):
                calls.append(1)
                if len(calls) > fails_at:
                    raise OSError("made-up failure of a write")
                return whole(self, *args)

            monkeypatch.setattr(VersionedTables, step, broken)
            with pytest.raises(OSError):
                make().process_batch(events, 1)
            monkeypatch.setattr(VersionedTables, step, whole)
            writes += 1
        assert _stream_tables(make()) == first
    assert writes == 8
    again = make()
    again.process_batch(events, 1)
    assert _stream_tables(make()) == _batch_tables(spark, base, events) != first


def test_a_torn_version_file_is_passed_over(spark, events):
    base = spark.createDataFrame(BASE, BASE_SCHEMA)
    ws = Workspace(spark, "torn", root=tempfile.mkdtemp(prefix="ratecraft-ws-"))
    job = FeedStreamJob(ws, "s", [ITEM_STATS, DAILY_COUNTS, CURRENT_RATINGS], base=base, buckets=2)
    job.prepare()
    with open(ws.path("s/_versions/000000000002.json"), "w") as f:
        f.write('{"buckets": 2, "fold')
    job.process_batch(events, 0)
    assert _stream_tables(job) == _batch_tables(spark, base, events)


def test_another_number_of_buckets_is_taken_over(spark, events):
    base = spark.createDataFrame(BASE, BASE_SCHEMA)
    ws = Workspace(spark, "grows", root=tempfile.mkdtemp(prefix="ratecraft-ws-"))
    for buckets in (2, 9, 5):
        job = FeedStreamJob(ws, "s", [CURRENT_RATINGS, ITEM_STATS, DAILY_COUNTS], base=base, buckets=buckets)
        job.prepare()
        job.process_batch(events, 0)
        assert _stream_tables(job) == _batch_tables(spark, base, events)


def test_the_stream_refuses_files_without_a_declared_column(spark, events):
    folder = tempfile.mkdtemp(prefix="ratecraft-bad-")
    events.limit(3).coalesce(1).write.parquet(os.path.join(folder, "feed"))
    events.drop("rating").coalesce(1).write.mode("append").parquet(os.path.join(folder, "feed"))
    job = FeedStreamJob(Workspace(spark, folder, root=folder + "/ws"), "s", [ITEM_STATS])
    with pytest.raises(Exception, match="missing column rating"):
        job.run(feed_stream(spark, os.path.join(folder, "feed")))
    assert job.valid_events().count() == 0
