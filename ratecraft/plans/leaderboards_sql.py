"""Reference SQL (DuckDB) for scores and leaderboards over the raw tables."""

from ratecraft.operators.bias import BIAS_BODY
from ratecraft.operators.ingest import CLEAN_RATINGS_CTE
from ratecraft.operators.split import SPLIT_CTE
from ratecraft.operators.tuning import TUNING_BODY

# The final stage fits on all of M and tunes and scores on V.
FINAL_CTE = (CLEAN_RATINGS_CTE
             + ",\ntrain AS (SELECT user_id, movie_id, rating FROM m),"
               "\ntest AS (SELECT user_id, movie_id, rating FROM v)")

BOARD_BODY = """,
board AS (
  SELECT 1 AS position, 'target' AS method, 0.8649 AS rmse,
         CAST(NULL AS DOUBLE) AS item_penalty, CAST(NULL AS DOUBLE) AS user_penalty
  UNION ALL
  SELECT 2, 'mean', sqrt(avg(power(t.rating - mu.mu, 2))), NULL, NULL FROM test t, mu
  UNION ALL
  SELECT 3, 'item', sqrt(avg(power(t.rating - (mu.mu + ie.b_i), 2))), NULL, NULL
  FROM test t JOIN ie USING (movie_id), mu
  UNION ALL
  SELECT 4, 'item_user', sqrt(avg(power(t.rating - (mu.mu + ie.b_i + ue.b_u), 2))), NULL, NULL
  FROM test t JOIN ie USING (movie_id) JOIN ue USING (user_id), mu
  UNION ALL
  SELECT 5, 'regularized', (SELECT max(rmse) FROM best_user),
         (SELECT coalesce(max(penalty), 0) FROM best_item),
         (SELECT coalesce(max(penalty), 0) FROM best_user))"""

TEST_BOARD_CTE = SPLIT_CTE + BIAS_BODY + TUNING_BODY + BOARD_BODY
FINAL_BOARD_CTE = FINAL_CTE + BIAS_BODY + TUNING_BODY + BOARD_BODY

MODEL_LEADERBOARD_SQL = "WITH " + TEST_BOARD_CTE + "\nSELECT * FROM board"
FINAL_EVALUATION_SQL = "WITH " + FINAL_BOARD_CTE + "\nSELECT * FROM board"
FULL_ANALYSIS_SQL = f"""
WITH test_stage AS (WITH {TEST_BOARD_CTE} SELECT * FROM board),
holdout_stage AS (WITH {FINAL_BOARD_CTE} SELECT * FROM board)
SELECT 'test' AS stage, * FROM test_stage
UNION ALL
SELECT 'holdout' AS stage, * FROM holdout_stage"""

MEAN_MODEL_SQL = "WITH " + SPLIT_CTE + """,
mu AS (SELECT avg(rating) AS mu FROM train)
SELECT 'mean' AS method, mu.mu, sqrt(avg(power(t.rating - mu.mu, 2))) AS rmse
FROM test t, mu GROUP BY mu.mu"""

BIAS_MODEL_JOB_SQL = "WITH " + SPLIT_CTE + TUNING_BODY + """
SELECT 'regularized' AS method,
       (SELECT coalesce(max(penalty), 0) FROM best_item) AS item_penalty,
       coalesce(max(penalty), 0) AS user_penalty, max(rmse) AS rmse
FROM best_user"""

# Effects fit on M with the default penalties, scoring every row of H.
_FALLBACK_CTE = (CLEAN_RATINGS_CTE + ",\ntrain AS (SELECT user_id, movie_id, rating FROM m)"
                 + BIAS_BODY)

PREDICT_WITH_FALLBACK_SQL = "WITH " + _FALLBACK_CTE + """
SELECT h.user_id, h.movie_id, h.rating,
       (SELECT avg(rating) FROM m) + coalesce(rie.b_i, 0) + coalesce(rue.b_u, 0) AS prediction,
       rie.b_i IS NULL OR rue.b_u IS NULL AS cold
FROM h LEFT JOIN rie USING (movie_id) LEFT JOIN rue USING (user_id)"""

RMSE_SQL = "WITH " + _FALLBACK_CTE + """,
scored AS (
  SELECT h.rating, (SELECT avg(rating) FROM m) + ie.b_i + ue.b_u AS prediction
  FROM h LEFT JOIN ie USING (movie_id) LEFT JOIN ue USING (user_id))
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE prediction IS NULL) AS n_unscored,
       CASE WHEN count(*) FILTER (WHERE prediction IS NULL) = 0
            THEN sqrt(avg(power(rating - prediction, 2))) END AS rmse,
       sqrt(avg(power(rating - prediction, 2))) AS rmse_scored
FROM scored"""

SPLIT_MODELLING_DATA_SQL = "WITH " + SPLIT_CTE + """,
dropped AS (SELECT user_id, movie_id FROM split WHERE held_out
            EXCEPT SELECT user_id, movie_id FROM test)
SELECT 'train' AS split, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies FROM train
UNION ALL
SELECT 'test', count(*), count(DISTINCT user_id), count(DISTINCT movie_id) FROM test
UNION ALL
SELECT 'dropped', count(*), count(DISTINCT user_id), count(DISTINCT movie_id) FROM dropped"""

LOAD_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at, title, genres FROM modelling_ratings"""

REFERENCE_SQL = {
    "load_ratings": LOAD_RATINGS_SQL,
    "mean_model": MEAN_MODEL_SQL,
    "model_leaderboard": MODEL_LEADERBOARD_SQL,
    "final_evaluation": FINAL_EVALUATION_SQL,
    "full_analysis": FULL_ANALYSIS_SQL,
    "bias_model_job": BIAS_MODEL_JOB_SQL,
    "predict_with_fallback": PREDICT_WITH_FALLBACK_SQL,
    "rmse": RMSE_SQL,
    "split_modelling_data": SPLIT_MODELLING_DATA_SQL,
}
