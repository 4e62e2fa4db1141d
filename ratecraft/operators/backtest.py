"""Error of the bias model when it is refitted at the start of every year.

Year y is predicted from the ratings before it. All years are fitted in one
pass: a movie's counts and sums of the years before y give its effect as of y,
and a user's ratings are looked up against those effects for each year in which
the user rates again. No table is read once per year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.operators.bias import DEFAULT_ITEM_PENALTY, DEFAULT_USER_PENALTY
from ratecraft.operators.evaluation import rmse_column
from ratecraft.operators.ingest import CLEAN_RATINGS_CTE
from ratecraft.session import stored, stored_beside


def _dated(ratings: DataFrame) -> DataFrame:
    """Rows with their UTC year, without null times and those of a reset clock."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("rated_at") / 86400).cast("int"))
    return ratings.filter(F.unix_micros("rated_at") != 0).select("user_id", "movie_id", "rating", F.year(day).alias("year"))


def _later(years: list[int]) -> F.Column:
    """One row for each of ``years`` after the row's own."""
    return F.explode(F.filter(F.array(*map(F.lit, years)), lambda y: y > F.col("year")))


def rolling_backtest(ratings: DataFrame, l_item: float = DEFAULT_ITEM_PENALTY,
                     l_user: float = DEFAULT_USER_PENALTY) -> DataFrame:
    """Per year with new rows and a history: sizes, and errors of mu and of the model on warm rows.

    A new row is warm when its movie and its user were rated or rated before.
    """
    rows = stored(_dated(ratings), "dated-ratings")
    per_year = rows.groupBy("year").agg(F.count("*").alias("n_new"), F.sum("rating").alias("total"))
    past = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    # One row per calendar year.
    history = stored(per_year.withColumn("n_history", F.sum("n_new").over(past))
                     .withColumn("mu", F.sum("total").over(past) / F.col("n_history"))
                     .filter("n_history is not null").select("year", "n_history", "n_new", "mu"), "yearly-history")
    years = [r.year for r in history.select("year").collect()]
    if not years:
        years = [-1]
    mu = F.broadcast(history.select(F.col("year").alias("as_of"), "mu"))
    movies = (rows.groupBy("movie_id", "year").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
              .select("movie_id", "n", "total", _later(years).alias("as_of"))
              .groupBy("movie_id", "as_of").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).join(mu, "as_of"))
    effects = stored_beside(movies.select("movie_id", "as_of", ((F.col("total") - F.col("n") * F.col("mu"))
                                                         / (F.col("n") + l_item)).alias("b_i")), "yearly-movie-effects")
    active = rows.select("user_id", F.col("year").alias("as_of")).distinct()
    before = (rows.join(active, "user_id").filter("year < as_of")
              .select("user_id", "movie_id", "rating", "as_of"))
    users = stored(before.join(effects, ["movie_id", "as_of"]).join(mu, "as_of").groupBy("user_id", "as_of")
                   .agg((F.sum(F.col("rating") - F.col("mu") - F.col("b_i")) / (F.count("*") + F.lit(l_user)))
                        .alias("b_u")), "yearly-user-effects")
    warm = (rows.withColumnRenamed("year", "as_of").join(effects, ["movie_id", "as_of"]).join(users, ["user_id", "as_of"])
            .join(mu, "as_of").withColumn("model", F.col("mu") + F.col("b_i") + F.col("b_u"))
            .groupBy(F.col("as_of").alias("year"))
            .agg(F.count("*").alias("n_warm"), rmse_column(prediction="mu").alias("rmse_mean"),
                 rmse_column(prediction="model").alias("rmse_regularized")))
    return history.join(warm, "year", "left").select(
        "year", "n_history", "n_new", F.coalesce("n_warm", F.lit(0)).alias("n_warm"), "rmse_mean", "rmse_regularized")


# Reference SQL (DuckDB) over the raw tables.
ROLLING_BACKTEST_SQL = "WITH " + CLEAN_RATINGS_CTE + """,
r AS (SELECT user_id, movie_id, rating, CAST(year(rated_at) AS INTEGER) AS year FROM m
      WHERE rated_at IS NOT NULL AND epoch_us(rated_at) != 0),
y AS (SELECT DISTINCT year FROM r),
seen AS (SELECT y.year AS as_of, r.* FROM y JOIN r ON r.year < y.year),
mu AS (SELECT as_of, avg(rating) AS mu, count(*) AS n_history FROM seen GROUP BY 1),
bi AS (SELECT as_of, movie_id, sum(rating - mu) / (count(*) + 4.5) AS b_i FROM seen JOIN mu USING (as_of) GROUP BY ALL),
bu AS (SELECT as_of, user_id, sum(rating - mu - b_i) / (count(*) + 5) AS b_u
       FROM seen JOIN mu USING (as_of) JOIN bi USING (as_of, movie_id) GROUP BY ALL)
SELECT r.year, n_history, count(*) AS n_new, count(b_i + b_u) AS n_warm,
       sqrt(avg(CASE WHEN b_i + b_u IS NOT NULL THEN (rating - mu) ** 2 END)) AS rmse_mean,
       sqrt(avg((rating - mu - b_i - b_u) ** 2)) AS rmse_regularized
FROM r JOIN mu ON mu.as_of = r.year
     LEFT JOIN bi ON bi.as_of = r.year AND bi.movie_id = r.movie_id
     LEFT JOIN bu ON bu.as_of = r.year AND bu.user_id = r.user_id
GROUP BY r.year, n_history"""
