"""Hand-computed rows for rating versions, event conflicts, the catalogue and context offsets."""

from __future__ import annotations

import datetime as dt

from ratecraft.operators import catalogue, context, history
from ratecraft.plans import queries
from ratecraft.sources.schema import FEED_SCHEMA, RAW_RATINGS_SCHEMA


def day(n, month=1, year=2012):
    return dt.datetime(year, month, n, 12, tzinfo=dt.timezone.utc)


def test_versions_end_at_the_next_entry_and_deletes_leave_no_row(spark):
    raw = spark.createDataFrame([(1, 1, 7, 3.0, day(1), "A", None), (2, 1, 7, 4.0, day(2), "A", None),
                                 (3, 2, 7, 4.0, None, "A", None), (4, 2, 7, 9.0, day(1), "A", None)], RAW_RATINGS_SCHEMA)
    events = spark.createDataFrame([(1, 1, 7, "rate", 5.0, day(2), day(3)), (2, 1, 7, "delete", None, day(4), day(4)),
                                    (3, 1, 7, "rate", 2.0, day(6), day(6))], FEED_SCHEMA)
    got = history.rating_history(raw, events).selectExpr("rating", "day(valid_from)", "day(valid_to)", "source").collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == [(3.0, 1, 2, "base"), (5.0, 2, 4, "feed"), (2.0, 6, None, "feed")]


def test_copies_conflict_only_when_their_payload_differs(spark):
    feed = spark.createDataFrame([(1, 1, 7, " Rate", 5.0, day(2), day(3)), (2, 1, 7, "rate", 5.0, None, day(3))], FEED_SCHEMA)
    replay = spark.createDataFrame([(1, 1, 7, "rate", 4.0, day(2), day(4)), (1, 1, 7, "RATE", 5.0, day(2), day(5)),
                                    (2, 1, 7, "RATE ", 5.0, None, day(6))], FEED_SCHEMA)
    got = history.feed_event_conflicts(feed, replay).orderBy("version").collect()
    assert [(r.event_id, r.version, r.rating, r.n_copies) for r in got] == [(1, 1, 5.0, 2), (1, 2, 4.0, 1)]


def test_catalogue_takes_the_most_frequent_spelling(spark):
    rows = [(1, " Up (2009)", "B"), (1, "UP (2009)", "A"), (1, "", None), (2, None, None), (3, "Heat (95)", "C")]
    got = catalogue.movie_catalogue(spark.createDataFrame(rows, "movie_id bigint, title string, genres string"))
    assert sorted(map(tuple, got.collect())) == [(1, "Up (2009)", 2009, "A", 3), (2, None, None, None, 1),
                                                 (3, "Heat (95)", None, "C", 1)]


def test_weeks_and_genres(spark):
    rows = spark.createDataFrame(
        [(1, day(2), "A|B|A", 1.0), (1, day(8), "(no genres listed)", 2.0), (2, day(30), "B", 6.0),
         (2, day(6, 2), None, 8.0), (2, None, "", 9.0), (2, dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc), "", 9.0)],
        "user_id bigint, rated_at timestamp, genres string, residual double")
    weeks = {str(r.week): (r.n, r.b_t) for r in context.time_effects(rows).collect()}
    assert weeks == {"2012-01-02": (2, 3.0), "2012-01-30": (1, 17 / 4), "2012-02-06": (1, 7.0)}
    assert sorted(map(tuple, context.genre_effects(rows).collect())) == [("A", 1, 1.0), ("B", 2, 3.5)]
    assert sorted(map(tuple, context.user_genre_effects(rows).collect())) == [(1, "A", 1, 1 / 6), (1, "B", 1, 1 / 6),
                                                                              (2, "B", 1, 1.0)]
