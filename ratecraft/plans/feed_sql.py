"""Reference SQL (DuckDB) for the feed merge and recommendations."""

from ratecraft.operators.bias import BIAS_CTE
from ratecraft.operators.feed import APPLY_RATING_FEED_CTE, DEDUPE_CTE
from ratecraft.operators.ingest import CLEAN_RATINGS_CTE

_MERGE_CTE = CLEAN_RATINGS_CTE + "," + DEDUPE_CTE + APPLY_RATING_FEED_CTE

APPLY_RATING_FEED_SQL = "WITH " + _MERGE_CTE + "\nSELECT * FROM c"

REFRESH_EFFECTS_AFTER_FEED_SQL = "WITH " + _MERGE_CTE + """,
mu AS (SELECT avg(rating) AS mu FROM c),
bi AS (SELECT movie_id, count(*) AS n, sum(rating - mu.mu) / (count(*) + 4.5) AS b_i
       FROM c, mu GROUP BY movie_id, mu.mu),
bu AS (SELECT c.user_id, count(*) AS n, sum(c.rating - mu.mu - bi.b_i) / (count(*) + 5.0) AS b_u
       FROM c JOIN bi USING (movie_id), mu GROUP BY c.user_id)
SELECT 'movie' AS side, movie_id AS id, n, b_i AS effect FROM bi
UNION ALL
SELECT 'user', user_id, n, b_u FROM bu"""

# Brute force: every train user against every train movie not paired in M.
BIAS_TOP_UNSEEN_MOVIES_SQL = "WITH " + BIAS_CTE + """,
cands AS (
  SELECT u.user_id, i.movie_id, i.b_i, u.b_u
  FROM rue u CROSS JOIN rie i
  WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.user_id = u.user_id AND m.movie_id = i.movie_id)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(b_i, 9) DESC, movie_id) AS rank
  FROM cands)
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id,
       (SELECT avg(rating) FROM train) + b_i + b_u AS prediction
FROM ranked WHERE rank <= 10"""

STREAM_FEED_INGEST_SQL = "WITH " + DEDUPE_CTE + "\nSELECT * FROM fv"

STREAM_FEED_UPSERT_SQL = APPLY_RATING_FEED_SQL

STREAM_ITEM_FEED_STATS_SQL = "WITH " + DEDUPE_CTE + """
SELECT movie_id,
       count(*) FILTER (WHERE action = 'rate') AS n_rate,
       count(*) FILTER (WHERE action = 'delete') AS n_delete,
       avg(rating) FILTER (WHERE action = 'rate') AS mean_rating,
       max(received_at) AS last_received_at
FROM fv GROUP BY movie_id"""

STREAM_DAILY_FEED_COUNTS_SQL = "WITH " + DEDUPE_CTE + """
SELECT CAST(rated_at AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) FILTER (WHERE action = 'rate') AS n_rate,
       count(*) FILTER (WHERE action = 'delete') AS n_delete
FROM fv WHERE epoch(received_at) - epoch(rated_at) <= 604800
GROUP BY 1"""

STREAM_MODEL_MONITOR_SQL = "WITH " + CLEAN_RATINGS_CTE + "," + DEDUPE_CTE + """,
mu AS (SELECT avg(rating) AS mu FROM m),
bi AS (SELECT movie_id, sum(rating - mu) / (count(*) + 4.5) AS b_i FROM m, mu GROUP BY 1),
bu AS (SELECT user_id, sum(rating - mu - b_i) / (count(*) + 5) AS b_u FROM m JOIN bi USING (movie_id), mu GROUP BY 1),
s AS (SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, b_i IS NULL OR b_u IS NULL AS cold,
             rating - mu - coalesce(b_i, 0) - coalesce(b_u, 0) AS e
      FROM fv LEFT JOIN bi USING (movie_id) LEFT JOIN bu USING (user_id), mu WHERE action = 'rate')
SELECT day, count(*) AS n_rated, count(*) FILTER (WHERE cold) AS n_cold, avg(e) AS mean_error, sqrt(avg(e * e)) AS rmse
FROM s GROUP BY day"""
