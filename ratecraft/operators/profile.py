"""Profiles of the training ratings: counts, means, offsets and summaries.

Every per-key table is one partial aggregation (map-side combine), so the
hot movie's rows collapse inside each map task before the shuffle.
Attaching group sizes to rows joins these tables back instead of using an
unordered window, which would send all of the hot movie's rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.operators.histogram import histogram, histogram_sql
from ratecraft.operators.split import SPLIT_CTE
from ratecraft.session import stored_beside

KEY = ["user_id", "movie_id"]


def global_mean(train: DataFrame) -> DataFrame:
    """One row: ``mu``, the mean rating, and ``n``, the row count."""
    return train.agg(F.avg("rating").alias("mu"), F.count("*").alias("n"))


def mean_rating(train: DataFrame) -> float:
    """mu as a Python float: one scalar, exact in double precision."""
    return float(train.agg(F.avg("rating")).first()[0])


def rating_distribution(train: DataFrame) -> DataFrame:
    return train.groupBy("rating").agg(F.count("*").alias("n"))


def user_activity(train: DataFrame) -> DataFrame:
    return train.groupBy("user_id").agg(F.count("*").alias("n"))


def item_popularity(train: DataFrame) -> DataFrame:
    return train.groupBy("movie_id").agg(F.count("*").alias("n"))


def user_mean_rating(train: DataFrame) -> DataFrame:
    return train.groupBy("user_id").agg(F.avg("rating").alias("mean_rating"))


def item_mean_rating(train: DataFrame) -> DataFrame:
    return train.groupBy("movie_id").agg(F.avg("rating").alias("mean_rating"))


def item_deviation(train: DataFrame, mu: float) -> DataFrame:
    """Each movie's mean offset from mu (equal to the unpenalized movie effect)."""
    return train.groupBy("movie_id").agg(F.avg(F.col("rating") - F.lit(mu)).alias("b_i"))


def user_deviation(train: DataFrame, mu: float) -> DataFrame:
    """Each user's raw mean offset from mu; no movie effect is removed first."""
    return train.groupBy("user_id").agg(F.avg(F.col("rating") - F.lit(mu)).alias("b_u"))


def attach_group_sizes(train: DataFrame) -> DataFrame:
    """Each train row with its movie's and its user's train row counts."""
    movies = stored_beside(item_popularity(train).withColumnRenamed("n", "n_movie"), "movie-counts")
    users = user_activity(train).withColumnRenamed("n", "n_user")
    return (train.select(*KEY, "rating")
            .join(movies, "movie_id").join(users, "user_id")
            .select(*KEY, "rating", "n_movie", "n_user"))


def _weighted_group_size() -> F.Column:
    """Mean over rows of the row's group size, from a table of group counts n."""
    n = F.col("n").cast("double")
    return F.bround(F.sum(n * n) / F.sum(n))


def summary_from_tables(users: DataFrame, movies: DataFrame, dist: DataFrame,
                        n_ratings: DataFrame) -> DataFrame:
    """The summary row from small tables: per-user and per-movie counts ``n``,
    the rating distribution ``(rating, n)`` and a one-row ``n_ratings``.

    Ratings are half steps, so the sums of n*r and n*r^2 are exact in double
    precision and give the mean and the sample spread without another pass
    over the rows.
    """
    n = F.col("n").cast("double")
    r = F.col("rating")
    spread = dist.agg(
        F.sum(n).alias("_n"), F.sum(n * r).alias("_s1"), F.sum(n * r * r).alias("_s2"),
        F.max(r).alias("max_rating"), F.min(r).alias("min_rating"))
    spread = spread.select(
        (F.col("_s1") / F.col("_n")).alias("avg_rating"),
        F.sqrt(F.try_divide(F.col("_s2") - F.col("_s1") * F.col("_s1") / F.col("_n"),
                            F.col("_n") - 1)).alias("sd_rating"),
        "max_rating", "min_rating")
    per_movie = movies.agg(F.count("*").alias("n_movies"),
                           _weighted_group_size().cast("bigint").alias("weighted_n_per_movie"))
    per_user = users.agg(F.count("*").alias("n_users"),
                         _weighted_group_size().cast("bigint").alias("weighted_n_per_user"))
    return (per_user.crossJoin(per_movie).crossJoin(n_ratings).crossJoin(spread)
            .select("n_users", "n_movies", "n_ratings", "avg_rating", "sd_rating",
                    "max_rating", "min_rating", "weighted_n_per_movie", "weighted_n_per_user"))


def summary_stats(train: DataFrame, m: DataFrame) -> DataFrame:
    """One row of train statistics, with M's row count as n_ratings.

    The weighted group sizes are the mean over rows of their group's size,
    sum(n^2) / sum(n), rounded half to even. Every part is an aggregate of a
    per-key table, and combining them is a join of single rows.
    """
    return summary_from_tables(user_activity(train), item_popularity(train),
                               rating_distribution(train),
                               m.agg(F.count("*").alias("n_ratings")))


def preview(train: DataFrame, n: int = 6) -> DataFrame:
    """The first ``n`` train rows by user_id, then movie_id (a top-k)."""
    return train.orderBy("user_id", "movie_id").limit(n)


def item_rating_levels(m: DataFrame) -> DataFrame:
    """Distinct (movie_id, title, rating) of the whole clean table."""
    return m.select("movie_id", "title", "rating").distinct()


def user_rating_levels(m: DataFrame) -> DataFrame:
    """Distinct (user_id, rating) of the whole clean table."""
    return m.select("user_id", "rating").distinct()


def user_profile(train: DataFrame, mu: float) -> DataFrame:
    """Per user in one aggregation: ``n``, ``mean_rating`` and the raw offset ``b_u``."""
    return train.groupBy("user_id").agg(
        F.count("*").alias("n"), F.avg("rating").alias("mean_rating"),
        F.avg(F.col("rating") - F.lit(mu)).alias("b_u"))


def movie_profile(train: DataFrame, mu: float) -> DataFrame:
    """Per movie in one aggregation: ``n``, ``mean_rating`` and the offset ``b_i``."""
    return train.groupBy("movie_id").agg(
        F.count("*").alias("n"), F.avg("rating").alias("mean_rating"),
        F.avg(F.col("rating") - F.lit(mu)).alias("b_i"))


# The charted histograms: name -> (profile side, column, log10 scale).
CHARTS = {
    "user_activity_histogram": ("user", "n", True),
    "item_popularity_histogram": ("movie", "n", True),
    "user_mean_histogram": ("user", "mean_rating", False),
    "item_mean_histogram": ("movie", "mean_rating", False),
    "item_deviation_histogram": ("movie", "b_i", False),
    "user_deviation_histogram": ("user", "b_u", False),
}


def chart_from_profiles(users: DataFrame, movies: DataFrame, name: str) -> DataFrame:
    side, column, log10 = CHARTS[name]
    return histogram(users if side == "user" else movies, column, log10=log10)


def chart(train: DataFrame, mu: float, name: str) -> DataFrame:
    """One named histogram straight from train."""
    side, column, log10 = CHARTS[name]
    profile_table = user_profile(train, mu) if side == "user" else movie_profile(train, mu)
    return histogram(profile_table, column, log10=log10)


def distribution_chart(dist: DataFrame) -> DataFrame:
    """The rating distribution in chart form: bin is the rank of the rating
    value (one row per star value, a bounded table) and lo = hi = the rating."""
    from pyspark.sql import Window

    return dist.select(
        F.lit("rating_distribution").alias("chart"),
        F.row_number().over(Window.orderBy("rating")).cast("int").alias("bin"),
        F.col("rating").alias("lo"), F.col("rating").alias("hi"), "n")


def long_chart_table(dist: DataFrame, charts: dict[str, DataFrame]) -> DataFrame:
    """The distribution and the named histograms stacked, tagged by ``chart``."""
    out = distribution_chart(dist)
    for name, table in charts.items():
        out = out.unionByName(table.select(F.lit(name).alias("chart"), "bin", "lo", "hi", "n"))
    return out


# Reference SQL (DuckDB) over the raw tables.
GLOBAL_MEAN_SQL = "WITH " + SPLIT_CTE + "\nSELECT avg(rating) AS mu, count(*) AS n FROM train"
RATING_DISTRIBUTION_SQL = ("WITH " + SPLIT_CTE
                           + "\nSELECT rating, count(*) AS n FROM train GROUP BY rating")
USER_ACTIVITY_SQL = "WITH " + SPLIT_CTE + "\nSELECT user_id, count(*) AS n FROM train GROUP BY 1"
ITEM_POPULARITY_SQL = "WITH " + SPLIT_CTE + "\nSELECT movie_id, count(*) AS n FROM train GROUP BY 1"
USER_MEAN_RATING_SQL = ("WITH " + SPLIT_CTE
                        + "\nSELECT user_id, avg(rating) AS mean_rating FROM train GROUP BY 1")
ITEM_MEAN_RATING_SQL = ("WITH " + SPLIT_CTE
                        + "\nSELECT movie_id, avg(rating) AS mean_rating FROM train GROUP BY 1")
ITEM_DEVIATION_SQL = ("WITH " + SPLIT_CTE + """
SELECT movie_id, avg(rating - (SELECT avg(rating) FROM train)) AS b_i FROM train GROUP BY 1""")
USER_DEVIATION_SQL = ("WITH " + SPLIT_CTE + """
SELECT user_id, avg(rating - (SELECT avg(rating) FROM train)) AS b_u FROM train GROUP BY 1""")
ATTACH_GROUP_SIZES_SQL = ("WITH " + SPLIT_CTE + """
SELECT user_id, movie_id, rating,
       count(*) OVER (PARTITION BY movie_id) AS n_movie,
       count(*) OVER (PARTITION BY user_id) AS n_user
FROM train""")
SUMMARY_STATS_SQL = ("WITH " + SPLIT_CTE + """,
im AS (SELECT movie_id, count(*) AS n FROM train GROUP BY 1),
iu AS (SELECT user_id, count(*) AS n FROM train GROUP BY 1)
SELECT (SELECT count(*) FROM iu) AS n_users,
       (SELECT count(*) FROM im) AS n_movies,
       (SELECT count(*) FROM m) AS n_ratings,
       avg(rating) AS avg_rating, stddev_samp(rating) AS sd_rating,
       max(rating) AS max_rating, min(rating) AS min_rating,
       (SELECT CAST(round_even(sum(n * n) / sum(n), 0) AS BIGINT) FROM im) AS weighted_n_per_movie,
       (SELECT CAST(round_even(sum(n * n) / sum(n), 0) AS BIGINT) FROM iu) AS weighted_n_per_user
FROM train""")
PREVIEW_SQL = ("WITH " + SPLIT_CTE
               + "\nSELECT * FROM train ORDER BY user_id, movie_id LIMIT 6")
ITEM_RATING_LEVELS_SQL = ("WITH " + SPLIT_CTE
                          + "\nSELECT DISTINCT movie_id, title, rating FROM m")
USER_RATING_LEVELS_SQL = "WITH " + SPLIT_CTE + "\nSELECT DISTINCT user_id, rating FROM m"

_CHART_SOURCES = {
    "user_activity_histogram": ("SELECT count(*) AS n FROM train GROUP BY user_id", "n", True),
    "item_popularity_histogram": ("SELECT count(*) AS n FROM train GROUP BY movie_id", "n", True),
    "user_mean_histogram": ("SELECT avg(rating) AS v0 FROM train GROUP BY user_id", "v0", False),
    "item_mean_histogram": ("SELECT avg(rating) AS v0 FROM train GROUP BY movie_id", "v0", False),
    "item_deviation_histogram": (
        "SELECT avg(rating - (SELECT avg(rating) FROM train)) AS v0 FROM train GROUP BY movie_id",
        "v0", False),
    "user_deviation_histogram": (
        "SELECT avg(rating - (SELECT avg(rating) FROM train)) AS v0 FROM train GROUP BY user_id",
        "v0", False),
}


def chart_sql(name: str) -> str:
    values_sql, column, log10 = _CHART_SOURCES[name]
    body = histogram_sql(values_sql, column, log10)
    # The histogram's WITH list continues the split's.
    return "WITH " + SPLIT_CTE + ",\n" + body.strip()[len("WITH "):]


USER_ACTIVITY_HISTOGRAM_SQL = chart_sql("user_activity_histogram")
ITEM_POPULARITY_HISTOGRAM_SQL = chart_sql("item_popularity_histogram")
USER_MEAN_HISTOGRAM_SQL = chart_sql("user_mean_histogram")
ITEM_MEAN_HISTOGRAM_SQL = chart_sql("item_mean_histogram")
ITEM_DEVIATION_HISTOGRAM_SQL = chart_sql("item_deviation_histogram")
USER_DEVIATION_HISTOGRAM_SQL = chart_sql("user_deviation_histogram")

PROFILE_REPORT_SQL = (
    "WITH " + SPLIT_CTE + """
SELECT 'rating_distribution' AS chart, CAST(row_number() OVER (ORDER BY rating) AS INTEGER) AS bin,
       rating AS lo, rating AS hi, count(*) AS n
FROM train GROUP BY rating"""
    + "".join(f"\nUNION ALL\nSELECT '{name}' AS chart, * FROM ({chart_sql(name)})"
              for name in _CHART_SOURCES))
