"""Where predictions of the test ratings are wrong, and whether one model really beats another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.operators.bias import BIAS_CTE
from ratecraft.operators.context import genre_list
from ratecraft.operators.evaluation import rmse_column
from ratecraft.session import stored

Z95 = 1.96     # standard errors on each side of a 95 % interval
STEPS = [("item", "mean"), ("item_user", "item"), ("regularized", "item_user")]


def size_band(n: str) -> F.Column:
    """The power of ten that starts the count's band: 1, 10, 100 and so on."""
    return F.concat(F.lit("1"), F.repeat(F.lit("0"), F.length(F.col(n).cast("string")) - 1))


def error_breakdown(test: DataFrame, ratings: DataFrame, mu: float, movie_effects: DataFrame,
                    user_effects: DataFrame) -> DataFrame:
    """``(dimension, value, n, mean_error, rmse)`` of the test rows as a whole and by group.

    Groups are the bands of the user's and the movie's number of training rows, each
    genre of the movie, and the year of the rating. A row without genres or
    without a valid time belongs to no such group.
    """
    key = ["user_id", "movie_id"]
    day = F.date_from_unix_date(F.floor(F.unix_seconds("rated_at") / 86400).cast("int"))
    year = F.when(F.unix_micros("rated_at") != 0, F.year(day).cast("string"))
    rows = (test.select(*key, "rating").join(ratings.select(*key, "rated_at", "genres"), key)
            .join(movie_effects.select("movie_id", "b_i", F.col("n").alias("movie_n")), "movie_id")
            .join(user_effects.select("user_id", "b_u", F.col("n").alias("user_n")), "user_id")
            .withColumn("prediction", F.lit(mu) + F.col("b_i") + F.col("b_u")))

    def group(dimension, value):
        return F.struct(F.lit(dimension).alias("dimension"), value.alias("value"))

    single = F.array(group("all", F.lit("all")), group("user_n", size_band("user_n")),
                     group("movie_n", size_band("movie_n")), group("year", year))
    genres = F.transform(F.coalesce(genre_list(), F.array().cast("array<string>")), lambda g: group("genre", g))
    return (rows.select("rating", "prediction", F.inline(F.concat(single, genres))).filter("value is not null")
            .groupBy("dimension", "value")
            .agg(F.count("*").alias("n"), F.avg(F.col("rating") - F.col("prediction")).alias("mean_error"),
                 rmse_column().alias("rmse")))


def leaderboard_gains(scored: DataFrame, steps=STEPS) -> DataFrame:
    """Each step's mean gain in squared error over its baseline, with a 95 % interval.

    ``scored`` has ``user_id``, ``rating`` and a column of predictions per method.
    A user's ratings are not independent, so the standard error is taken over
    users' sums. It is null with fewer than two users, as is the gain without rows.
    """
    def gain(method, baseline):
        return ((F.col("rating") - F.col(baseline)) * (F.col("rating") - F.col(baseline))
                - (F.col("rating") - F.col(method)) * (F.col("rating") - F.col(method)))

    users = stored(scored.groupBy("user_id").agg(
        F.count("*").alias("n"), *(F.sum(gain(*step)).alias(f"gain_{step[0]}") for step in steps)), "gains-by-user")
    totals = users.agg(F.sum("n").alias("rows"), F.count("*").alias("users"),
                       *((F.sum(f"gain_{m}") / F.sum("n")).alias(f"mean_{m}") for m, _ in steps))   # one row

    def squares(method):
        off = F.col(f"gain_{method}") - F.col("n") * F.col(f"mean_{method}")
        return F.sum(off * off).alias(f"squares_{method}")

    one = totals.join(users.join(F.broadcast(totals)).agg(*(squares(m) for m, _ in steps)))
    error = "sqrt(users / nullif(users - 1, 0) * squares_{0}) / rows"
    rows = [F.struct(F.lit(m).alias("method"), F.lit(b).alias("baseline"), F.col(f"mean_{m}").alias("gain"),
                     F.expr(f"if(users > 1, {error.format(m)}, null)").alias("std_error")) for m, b in steps]
    return one.select(F.inline(F.array(*rows))).withColumns({
        "low": F.col("gain") - Z95 * F.col("std_error"), "high": F.col("gain") + Z95 * F.col("std_error")})


# Reference SQL (DuckDB) over the raw tables.
ERROR_BREAKDOWN_SQL = "WITH " + BIAS_CTE + """,
s AS (SELECT t.rating - (SELECT avg(rating) FROM train) - rie.b_i - rue.b_u AS e, rie.n AS movie_n, rue.n AS user_n,
             m.genres, m.rated_at
      FROM test t JOIN m ON m.user_id = t.user_id AND m.movie_id = t.movie_id
           JOIN rie ON rie.movie_id = t.movie_id JOIN rue ON rue.user_id = t.user_id),
d AS (SELECT 'all' AS dimension, 'all' AS value, e FROM s
      UNION ALL SELECT 'user_n', CAST(CAST(10 ** floor(log10(user_n)) AS BIGINT) AS VARCHAR), e FROM s
      UNION ALL SELECT 'movie_n', CAST(CAST(10 ** floor(log10(movie_n)) AS BIGINT) AS VARCHAR), e FROM s
      UNION ALL SELECT 'year', CAST(year(rated_at) AS VARCHAR), e FROM s WHERE epoch_us(rated_at) != 0
      UNION ALL SELECT 'genre', unnest(list_distinct(string_split(genres, '|'))), e FROM s
                WHERE genres != '(no genres listed)')
SELECT dimension, value, count(*) AS n, avg(e) AS mean_error, sqrt(avg(e * e)) AS rmse
FROM d WHERE value != '' GROUP BY ALL"""
LEADERBOARD_GAINS_SQL = "WITH " + BIAS_CTE + """,
e AS (SELECT user_id, rating - mu AS e0, rating - mu - ie.b_i AS e1, rating - mu - ie.b_i - ue.b_u AS e2,
             rating - mu - rie.b_i - rue.b_u AS e3
      FROM test JOIN ie USING (movie_id) JOIN ue USING (user_id) JOIN rie USING (movie_id) JOIN rue USING (user_id),
           (SELECT avg(rating) AS mu FROM train)),
g AS (SELECT user_id, 'item' AS method, 'mean' AS baseline, e0 * e0 - e1 * e1 AS gain FROM e
      UNION ALL SELECT user_id, 'item_user', 'item', e1 * e1 - e2 * e2 FROM e
      UNION ALL SELECT user_id, 'regularized', 'item_user', e2 * e2 - e3 * e3 FROM e),
a AS (SELECT method, baseline, avg(gain) AS gain, count(*) AS t FROM g GROUP BY ALL),
d AS (SELECT g.method, g.user_id, sum(g.gain - a.gain) AS d FROM g JOIN a USING (method) GROUP BY ALL),
s AS (SELECT method, CASE WHEN count(*) > 1 THEN sqrt(count(*) / (count(*) - 1) * sum(d * d)) END AS s FROM d GROUP BY 1)
SELECT method, baseline, gain, s / t AS std_error, gain - 1.96 * s / t AS low, gain + 1.96 * s / t AS high
FROM a JOIN s USING (method)"""
