"""The rating event feed: deduplication, validation and merging.

The feed is delivered at least once. ``dedupe_feed`` keeps one copy per
``event_id``: the earliest received, ties broken by the least (user_id,
movie_id, action, rating, rated_at) with nulls last. Actions are trimmed of
surrounding white space and lower-cased.

An event is valid when ``rated_at`` is set and it is a ``delete`` or a
``rate`` whose rating passes the rating rule. ``apply_feed`` merges valid
events into a ratings table: per (user_id, movie_id) the candidate with
the latest ``rated_at`` wins (a base row's null counts as earliest); ties go
to the feed over the base, then to the later ``received_at``, then to the
larger ``event_id``. A winning delete removes the pair. The merge is a
deterministic reduction, so applying the same feed twice, or its events in
any order, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.functions import canonical_action, first_per_key, is_valid_rating
from ratecraft.sources.schema import FEED_COLUMNS

KEY = ["user_id", "movie_id"]

# Events received more than this many seconds after they happened are late.
LATE_AFTER_SECONDS = 7 * 24 * 3600

def dedupe_order() -> list[F.Column]:
    """Order that picks the kept copy of an event: earliest received first."""
    return [
        F.col("received_at").asc_nulls_last(),
        F.col("user_id").asc_nulls_last(),
        F.col("movie_id").asc_nulls_last(),
        F.col("action").asc_nulls_last(),
        F.col("rating").asc_nulls_last(),
        F.col("rated_at").asc_nulls_last(),
    ]

MERGED_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "source", "event_id"]


def with_canonical_action(feed: DataFrame) -> DataFrame:
    return feed.withColumn("action", canonical_action("action"))


def dedupe_feed(feed: DataFrame) -> DataFrame:
    """One row per event_id, the earliest-received copy, action canonical."""
    return first_per_key(with_canonical_action(feed), ["event_id"], dedupe_order()) \
        .select(*FEED_COLUMNS)


def is_valid_event() -> F.Column:
    action = F.col("action")
    return F.coalesce(
        F.col("rated_at").isNotNull()
        & ((action == "delete") | ((action == "rate") & is_valid_rating("rating"))),
        F.lit(False))


def event_rejection_reason() -> F.Column:
    action = F.col("action")
    return (F.when(F.col("rated_at").isNull(), F.lit("null_rated_at"))
            .when(action.isNull() | ~action.isin("rate", "delete"), F.lit("unknown_action"))
            .when((action == "rate") & ~is_valid_rating("rating"), F.lit("invalid_rating")))


def valid_events(events: DataFrame) -> DataFrame:
    """Deduplicated events that the merge accepts."""
    return events.filter(is_valid_event())


def feed_quarantine(events: DataFrame) -> DataFrame:
    """Deduplicated events that the merge ignores, with the first failing reason."""
    return events.filter(~is_valid_event()).withColumn("reason", event_rejection_reason())


def merge_candidates(base: DataFrame, events: DataFrame) -> DataFrame:
    """Base rows and valid events in one shape, ready for the per-pair choice."""
    base_rows = base.select(
        *KEY, "rating", "rated_at", F.lit("base").alias("source"),
        F.lit(None).cast("bigint").alias("event_id"),
        F.lit(None).cast("timestamp").alias("received_at"),
        F.lit(False).alias("is_delete"))
    feed_rows = events.select(
        *KEY, "rating", "rated_at", F.lit("feed").alias("source"), "event_id", "received_at",
        (F.col("action") == "delete").alias("is_delete"))
    return base_rows.unionByName(feed_rows)


def merge_order() -> list[F.Column]:
    """Order that picks a pair's winner; 'feed' sorts before 'base' descending."""
    return [
        F.col("rated_at").desc_nulls_last(),
        F.col("source").desc(),
        F.col("received_at").desc_nulls_last(),
        F.col("event_id").desc_nulls_last(),
    ]


def apply_feed(base: DataFrame, events: DataFrame) -> DataFrame:
    """Current ratings after merging valid deduplicated ``events`` into ``base``.

    ``base`` may be M (``source`` taken as 'base') or an earlier merge result
    that already carries ``source``, ``event_id`` and ``received_at``.
    """
    if "source" in base.columns:
        base_rows = base.select(
            *KEY, "rating", "rated_at", "source", "event_id",
            (F.col("received_at") if "received_at" in base.columns
             else F.lit(None).cast("timestamp")).alias("received_at"),
            F.lit(False).alias("is_delete"))
        feed_rows = valid_events(events).select(
            *KEY, "rating", "rated_at", F.lit("feed").alias("source"), "event_id",
            "received_at", (F.col("action") == "delete").alias("is_delete"))
        candidates = base_rows.unionByName(feed_rows)
    else:
        candidates = merge_candidates(base, valid_events(events))
    winners = first_per_key(candidates, KEY, merge_order())
    return winners.filter(~F.col("is_delete")).select(*MERGED_COLUMNS)


def late_events(events: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Events received more than ``late_after`` seconds after they happened."""
    delay = F.unix_seconds("received_at") - F.unix_seconds("rated_at")
    return (events.filter(F.col("rated_at").isNotNull() & (delay > late_after))
            .select("event_id", "user_id", "movie_id", "action", "rated_at", "received_at",
                    delay.cast("bigint").alias("delay_seconds")))


# Reference SQL (DuckDB) over the raw tables.
DEDUPE_CTE = """
fd AS (
  SELECT event_id, user_id, movie_id,
         lower(regexp_replace(action, '^\\s+|\\s+$', '', 'g')) AS action,
         rating, rated_at, received_at
  FROM rating_feed
  QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY received_at NULLS LAST, user_id NULLS LAST, movie_id NULLS LAST,
             lower(regexp_replace(action, '^\\s+|\\s+$', '', 'g')) NULLS LAST,
             rating NULLS LAST, rated_at NULLS LAST) = 1),
fv AS (
  SELECT * FROM fd
  WHERE rated_at IS NOT NULL
    AND (action = 'delete'
         OR (action = 'rate' AND rating >= 0.5 AND rating <= 5 AND rating * 2 = floor(rating * 2))))"""

FEED_EVENT_DEDUPE_SQL = "WITH " + DEDUPE_CTE + "\nSELECT * FROM fd"

LATE_FEED_EVENTS_SQL = "WITH " + DEDUPE_CTE + """
SELECT event_id, user_id, movie_id, action, rated_at, received_at,
       CAST(epoch(received_at) - epoch(rated_at) AS BIGINT) AS delay_seconds
FROM fd
WHERE rated_at IS NOT NULL AND epoch(received_at) - epoch(rated_at) > 604800"""

APPLY_RATING_FEED_CTE = """,
cand AS (
  SELECT user_id, movie_id, rating, rated_at, 'base' AS source, CAST(NULL AS BIGINT) AS event_id,
         CAST(NULL AS TIMESTAMPTZ) AS received_at, false AS is_delete
  FROM m
  UNION ALL
  SELECT user_id, movie_id, rating, rated_at, 'feed', event_id, received_at, action = 'delete'
  FROM fv),
cur AS (
  SELECT * FROM cand
  QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id
    ORDER BY rated_at DESC NULLS LAST, source DESC, received_at DESC NULLS LAST,
             event_id DESC NULLS LAST) = 1),
c AS (SELECT user_id, movie_id, rating, rated_at, source, event_id FROM cur WHERE NOT is_delete)"""
