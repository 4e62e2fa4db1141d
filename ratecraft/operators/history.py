"""What happened to ratings and events over time: versions and conflicting copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.functions import valid_rating_filter
from ratecraft.operators.feed import DEDUPE_CTE, KEY, merge_candidates, merge_order, valid_events, with_canonical_action
from ratecraft.operators.ingest import VALID_RATING_SQL

PAYLOAD = ["user_id", "movie_id", "action", "rating", "rated_at"]


def feed_event_conflicts(*deliveries: DataFrame) -> DataFrame:
    """Every payload of the event ids that were delivered with more than one.

    Version 1 is the payload that deduplication keeps. Copies are counted per
    payload first, so repeats shrink before the per-event ranking.
    """
    copies = None
    for part in map(with_canonical_action, deliveries):
        copies = part if copies is None else copies.unionByName(part)
    payloads = copies.groupBy("event_id", *PAYLOAD).agg(
        F.min("received_at").alias("first_received_at"), F.count("*").alias("n_copies"))
    event = Window.partitionBy("event_id")
    order = [F.col(c).asc_nulls_last() for c in ["first_received_at", *PAYLOAD]]
    return (payloads.withColumn("version", F.row_number().over(event.orderBy(*order)))
            .withColumn("_versions", F.count("*").over(event)).filter("_versions > 1")
            .select("event_id", "version", *PAYLOAD, "first_received_at", "n_copies"))


def rating_history(raw: DataFrame, events: DataFrame) -> DataFrame:
    """Every version of each rating with the time it held.

    ``raw`` is the modelling export, ``events`` the deduplicated feed. Of
    entries at the same time the one that the feed merge prefers stays. A
    delete only ends the rating before it. Entries without a time are left out.
    """
    entries = (merge_candidates(raw.filter(valid_rating_filter("rating")), valid_events(events))
               .filter("rated_at is not null"))
    pair = Window.partitionBy(*KEY).orderBy(F.col("rated_at"), *merge_order()[1:], F.col("rating").desc_nulls_last())
    return (entries.withColumn("_before", F.lag("rated_at").over(pair))
            .filter("_before is null or _before != rated_at")
            .withColumn("valid_to", F.lead("rated_at").over(pair)).filter("not is_delete")
            .select(*KEY, "rating", F.col("rated_at").alias("valid_from"), "valid_to", "source"))


# Reference SQL (DuckDB) over the raw tables.
FEED_EVENT_CONFLICTS_SQL = """
WITH c AS (
  SELECT event_id, user_id, movie_id, lower(regexp_replace(action, '^\\s+|\\s+$', '', 'g')) AS action,
         rating, rated_at, received_at
  FROM (SELECT * FROM rating_feed UNION ALL SELECT * FROM rating_feed_replay)),
p AS (SELECT event_id, user_id, movie_id, action, rating, rated_at, min(received_at) AS first_received_at,
             count(*) AS n_copies
      FROM c GROUP BY ALL)
SELECT event_id, CAST(row_number() OVER (
         PARTITION BY event_id
         ORDER BY first_received_at, user_id NULLS LAST, movie_id NULLS LAST, action NULLS LAST,
                  rating NULLS LAST, rated_at NULLS LAST) AS INTEGER) AS version,
       user_id, movie_id, action, rating, rated_at, first_received_at, n_copies
FROM p QUALIFY count(*) OVER (PARTITION BY event_id) > 1"""
RATING_HISTORY_SQL = "WITH " + DEDUPE_CTE + f""",
e AS (
  SELECT user_id, movie_id, rating, rated_at, 'base' AS source, NULL AS received_at, NULL AS event_id, false AS gone
  FROM modelling_ratings WHERE {VALID_RATING_SQL} AND rated_at IS NOT NULL
  UNION ALL
  SELECT user_id, movie_id, rating, rated_at, 'feed', received_at, event_id, action = 'delete' FROM fv),
one AS (
  SELECT * FROM e QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id, rated_at
    ORDER BY source DESC, received_at DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC) = 1),
spans AS (SELECT *, lead(rated_at) OVER (PARTITION BY user_id, movie_id ORDER BY rated_at) AS valid_to FROM one)
SELECT user_id, movie_id, rating, rated_at AS valid_from, valid_to, source FROM spans WHERE NOT gone"""
