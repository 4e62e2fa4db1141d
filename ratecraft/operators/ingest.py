"""Validation and deduplication of raw rating exports.

A rating is valid when it is not null, lies in [0.5, 5] and is a half step.
Among valid rows of one (user_id, movie_id) the kept row has the latest
``rated_at`` (null counts as earliest); ties go to the higher rating, the
smaller export row number ``x``, then the smaller title and genres with nulls
last. Rejected rows go to a quarantine table with the first failing reason.

The clean modelling table is called M and the clean holdout H throughout
the package. H carries ``warm``: its user and its movie both occur in M.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.functions import (
    first_per_key,
    is_valid_rating,
    rejection_reason,
    valid_rating_filter,
)
from ratecraft.session import stored_beside
from ratecraft.sources.schema import RATING_COLUMNS

KEY = ["user_id", "movie_id"]

def keep_order() -> list[F.Column]:
    """Total order that picks the kept row among valid rows of one pair."""
    return [
        F.col("rated_at").desc_nulls_last(),
        F.col("rating").desc(),
        F.col("x").asc(),
        F.col("title").asc_nulls_last(),
        F.col("genres").asc_nulls_last(),
    ]

QUARANTINE_COLUMNS = ["source", "x", "user_id", "movie_id", "rating", "rated_at", "reason"]

# Reference SQL (DuckDB) for the clean tables, as common table expressions
# over the raw tables modelling_ratings and holdout_ratings.
VALID_RATING_SQL = "rating >= 0.5 AND rating <= 5 AND rating * 2 = floor(rating * 2)"

CLEAN_TABLE_SQL = """
  SELECT user_id, movie_id, rating, rated_at, title, genres
  FROM {table}
  WHERE {valid}
  QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id
    ORDER BY rated_at DESC NULLS LAST, rating DESC, x, title NULLS LAST, genres NULLS LAST) = 1
"""

CLEAN_RATINGS_CTE = (
    "m AS (" + CLEAN_TABLE_SQL.format(table="modelling_ratings", valid=VALID_RATING_SQL) + "),\n"
    "h0 AS (" + CLEAN_TABLE_SQL.format(table="holdout_ratings", valid=VALID_RATING_SQL) + "),\n"
    "h AS (SELECT h0.*, (h0.user_id IN (SELECT user_id FROM m)"
    " AND h0.movie_id IN (SELECT movie_id FROM m)) AS warm FROM h0),\n"
    "v AS (SELECT user_id, movie_id, rating FROM h WHERE warm)"
)

INGEST_MODELLING_RATINGS_SQL = "WITH " + CLEAN_RATINGS_CTE + "\nSELECT * FROM m"

INGEST_HOLDOUT_RATINGS_SQL = "WITH " + CLEAN_RATINGS_CTE + "\nSELECT * FROM h"

RATING_QUARANTINE_SQL = """
SELECT source, x, user_id, movie_id, rating, rated_at,
       CASE WHEN rating IS NULL THEN 'null_rating'
            WHEN rating < 0.5 OR rating > 5 OR isnan(rating) THEN 'out_of_range'
            ELSE 'not_half_step' END AS reason
FROM (SELECT 'modelling_ratings' AS source, * FROM modelling_ratings
      UNION ALL
      SELECT 'holdout_ratings' AS source, * FROM holdout_ratings)
WHERE NOT coalesce(rating >= 0.5 AND rating <= 5 AND rating * 2 = floor(rating * 2), false)
"""

DUPLICATE_RATING_PAIRS_SQL = """
SELECT user_id, movie_id, count(*) AS n_rows,
       count(DISTINCT row(x, rating, rated_at, title, genres)) AS n_distinct_rows,
       count(DISTINCT rating) AS n_distinct_ratings,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM modelling_ratings r
GROUP BY user_id, movie_id
HAVING count(*) > 1
"""

HOLDOUT_OVERLAP_SQL = "WITH " + CLEAN_RATINGS_CTE + """
SELECT m.user_id, m.movie_id, m.rating AS modelling_rating, h.rating AS holdout_rating,
       m.rating = h.rating AS same_rating
FROM m JOIN h USING (user_id, movie_id)
"""

COLD_HOLDOUT_ROWS_SQL = "WITH " + CLEAN_RATINGS_CTE + """
SELECT user_id, movie_id, rating,
       user_id NOT IN (SELECT user_id FROM m) AS cold_user,
       movie_id NOT IN (SELECT movie_id FROM m) AS cold_movie
FROM h WHERE NOT warm
"""


def clean_ratings(raw: DataFrame) -> DataFrame:
    """One valid row per (user_id, movie_id) of a raw export (M or H0)."""
    valid = raw.filter(valid_rating_filter("rating"))
    return first_per_key(valid, KEY, keep_order()).select(*RATING_COLUMNS)


def quarantine(raw: DataFrame, source: str) -> DataFrame:
    """Every raw row whose rating fails validation, with the reason.

    Repeated input rows are listed as often as they occur; the quarantined
    rows and the valid rows together make up the input.
    """
    return (raw.filter(~is_valid_rating("rating"))
            .select(F.lit(source).alias("source"), "x", "user_id", "movie_id",
                    "rating", "rated_at", rejection_reason("rating").alias("reason")))


def known_ids(m: DataFrame, col: str) -> DataFrame:
    """Distinct values of one id column of M."""
    return m.select(col).distinct()


def mark_warm(h: DataFrame, m: DataFrame) -> DataFrame:
    """H with ``warm``: its user occurs in M and its movie occurs in M.

    Each flag is a left join to the distinct ids of M. The movie side has
    one row per movie and is stored, so a hot movie on the H side is split by
    adaptive skew handling or the join becomes a broadcast once the id table
    is measured small.
    """
    users = known_ids(m, "user_id").withColumn("_known_user", F.lit(True))
    movies = stored_beside(known_ids(m, "movie_id").withColumn("_known_movie", F.lit(True)), "known-movies")
    return (h.join(movies, "movie_id", "left").join(users, "user_id", "left")
            .withColumn("cold_user", F.col("_known_user").isNull())
            .withColumn("cold_movie", F.col("_known_movie").isNull())
            .withColumn("warm", ~F.col("cold_user") & ~F.col("cold_movie"))
            .drop("_known_user", "_known_movie"))


def clean_holdout(raw_holdout: DataFrame, m: DataFrame) -> DataFrame:
    """H: the holdout cleaned by M's rules, with the ``warm`` flag."""
    return (mark_warm(clean_ratings(raw_holdout), m)
            .select(*RATING_COLUMNS, "warm"))


def validation_set(h: DataFrame) -> DataFrame:
    """V: the rows of H whose user and movie both occur in M."""
    return h.filter("warm").select("user_id", "movie_id", "rating")


def duplicate_rating_pairs(raw: DataFrame) -> DataFrame:
    """Pairs delivered in more than one raw row, valid or not.

    Two partial aggregations: rows collapse to distinct whole rows per pair
    first (exact copies shrink map-side), then per pair.
    """
    cols = ["x", "user_id", "movie_id", "rating", "rated_at", "title", "genres"]
    per_row = raw.groupBy(*cols).agg(F.count("*").alias("_copies"))
    return (per_row.groupBy(*KEY)
            .agg(F.sum("_copies").alias("n_rows"),
                 F.count("*").alias("n_distinct_rows"),
                 F.count_distinct("rating").alias("n_distinct_ratings"),
                 F.min("rated_at").alias("first_rated_at"),
                 F.max("rated_at").alias("last_rated_at"))
            .filter(F.col("n_rows") > 1)
            .select(*KEY, F.col("n_rows").cast("bigint"), "n_distinct_rows",
                    "n_distinct_ratings", "first_rated_at", "last_rated_at"))


def holdout_overlap(m: DataFrame, h: DataFrame) -> DataFrame:
    """Clean holdout pairs that also occur in M, with both ratings."""
    return (m.select(*KEY, F.col("rating").alias("modelling_rating"))
            .join(h.select(*KEY, F.col("rating").alias("holdout_rating")), KEY)
            .withColumn("same_rating", F.col("modelling_rating") == F.col("holdout_rating")))


def cold_holdout_rows(m: DataFrame, h_clean: DataFrame) -> DataFrame:
    """Rows of H whose user or movie never occurs in M."""
    return (mark_warm(h_clean.select(*KEY, "rating"), m)
            .filter(~F.col("warm"))
            .select(*KEY, "rating", "cold_user", "cold_movie"))


def movie_title_variants(raw: DataFrame) -> DataFrame:
    """Stored title spellings of movies that carry more than one.

    One row per (movie_id, title) of such a movie, over all raw rows, with
    ``n_rows`` and ``canonical``: the spelling most rows carry (ties go to
    the smaller title, nulls last). Spellings are first counted per
    (movie_id, title) with map-side combine, so the per-movie step only sees
    a movie's distinct spellings, however many rows the movie has.
    """
    spellings = raw.groupBy("movie_id", "title").agg(F.count("*").alias("n_rows"))
    per_movie = Window.partitionBy("movie_id")
    ranked = Window.partitionBy("movie_id").orderBy(
        F.col("n_rows").desc(), F.col("title").asc_nulls_last())
    return (spellings
            .withColumn("_variants", F.count("*").over(per_movie))
            .filter(F.col("_variants") > 1)
            .withColumn("canonical", F.row_number().over(ranked) == 1)
            .select("movie_id", "title", "n_rows", "canonical"))


MOVIE_TITLE_VARIANTS_SQL = """
WITH s AS (SELECT movie_id, title, count(*) AS n_rows FROM modelling_ratings GROUP BY 1, 2),
v AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS k,
             row_number() OVER (PARTITION BY movie_id ORDER BY n_rows DESC, title NULLS LAST) AS r
      FROM s)
SELECT movie_id, title, n_rows, r = 1 AS canonical FROM v WHERE k > 1
"""
