"""Offsets by genre, week and personal taste on what the bias model leaves.

A residual is rating - mu - b_i - b_u of a training row. A row with several
genres counts fully under each; a row without genres counts under none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.operators.bias import BIAS_CTE
from ratecraft.session import stored

NO_GENRES = "(no genres listed)"
USER_GENRE_PENALTY = 5.0
WEEKS_EACH_SIDE = 4   # of the nine weeks over which the weekly offset is smoothed


def residuals(train: DataFrame, mu: float, movie_effects: DataFrame, user_effects: DataFrame) -> DataFrame:
    """``(user_id, rated_at, genres, residual)`` of every training row."""
    return (train.join(movie_effects.select("movie_id", "b_i"), "movie_id")
            .join(user_effects.select("user_id", "b_u"), "user_id")
            .select("user_id", "rated_at", "genres",
                    (F.col("rating") - F.lit(mu) - F.col("b_i") - F.col("b_u")).alias("residual")))


def genre_list() -> F.Column:
    """The distinct genres named in ``genres``: none for the text that says so, null for null."""
    named = F.when(F.col("genres") == NO_GENRES, "").otherwise(F.col("genres"))
    return F.array_distinct(F.filter(F.split(named, r"\|"), lambda g: g != ""))


def by_genre(rows: DataFrame) -> DataFrame:
    """One row per residual and distinct genre of its movie."""
    return rows.withColumn("genre", F.explode(genre_list()))


def week() -> F.Column:
    """Days from the epoch to the Monday (UTC) before ``rated_at``; null if the time is null or a reset clock's."""
    day = F.floor(F.unix_seconds("rated_at") / 86400)
    return F.when(F.unix_micros("rated_at") != 0, day - F.pmod(day + 3, F.lit(7)))


def genre_effects(rows: DataFrame) -> DataFrame:
    """``(genre, n, b_g)``: the mean residual per genre."""
    return by_genre(rows).groupBy("genre").agg(F.count("*").alias("n"), F.avg("residual").alias("b_g"))


def user_genre_effects(rows: DataFrame, penalty: float = USER_GENRE_PENALTY) -> DataFrame:
    """``(user_id, genre, n, b_ug)``: the shrunk residual per user and genre."""
    return (by_genre(rows).groupBy("user_id", "genre")
            .agg(F.count("*").alias("n"), (F.sum("residual") / (F.count("*") + F.lit(penalty))).alias("b_ug")))


def time_effects(rows: DataFrame) -> DataFrame:
    """``(week, n, b_t)``: the mean residual of the nine weeks around each week.

    Weeks start on Monday in UTC. Times that are null or the epoch itself, which
    a reset clock gives, have no week. Residuals are summed per week first;
    only those sums are then added to the neighbouring weeks.
    """
    weeks = (rows.withColumn("monday", week()).filter("monday is not null").groupBy("monday")
             .agg(F.count("*").alias("rows"), F.sum("residual").alias("total")))
    near = F.explode(F.sequence(F.lit(-WEEKS_EACH_SIDE), F.lit(WEEKS_EACH_SIDE)))
    return (weeks.withColumn("shift", near)
            .groupBy((F.col("monday") + 7 * F.col("shift")).cast("int").alias("monday"))
            .agg(F.sum(F.when(F.col("shift") == 0, F.col("rows"))).alias("n"),
                 (F.sum("total") / F.sum("rows")).alias("b_t"))
            .filter("n is not null")
            .select(F.date_add(F.lit("1970-01-01").cast("date"), F.col("monday")).alias("week"), "n", "b_t"))


def score_offsets(test: DataFrame, ratings: DataFrame, mu: float, movie_effects: DataFrame, user_effects: DataFrame,
                  genres: DataFrame, weeks: DataFrame, user_genres: DataFrame) -> DataFrame:
    """``(method, rmse)`` of the bias model alone and with each of the three offsets added.

    A row takes the mean offset of its genres. Offsets that do not exist count as 0.
    """
    key = ["user_id", "movie_id"]
    rows = (test.select(*key, "rating").join(ratings.select(*key, "rated_at", "genres"), key)
            .join(movie_effects.select("movie_id", "b_i"), "movie_id").join(user_effects.select("user_id", "b_u"), "user_id")
            .select(*key, "genres", week().alias("monday"),
                    (F.col("rating") - F.lit(mu) - F.col("b_i") - F.col("b_u")).alias("left")))
    rows = stored(rows, "test-residuals")
    by_row = (by_genre(rows.select(*key, "genres")).join(genres.select("genre", "b_g"), "genre", "left")
              .join(user_genres.select("user_id", "genre", "b_ug"), ["user_id", "genre"], "left")
              .groupBy(*key).agg(F.avg(F.coalesce("b_g", F.lit(0.0))).alias("genre"),
                                 F.avg(F.coalesce("b_ug", F.lit(0.0))).alias("user_genre")))
    monday = F.unix_date("week").cast("bigint").alias("monday")
    offsets = {"regularized": F.lit(0.0), "genre": F.col("genre"), "time": F.col("b_t"), "user_genre": F.col("user_genre")}

    def error(offset):
        off = F.col("left") - F.coalesce(offset, F.lit(0.0))
        return F.sqrt(F.avg(off * off))

    one = (rows.join(by_row, key, "left").join(weeks.select(monday, "b_t"), "monday", "left")
           .agg(*(error(offset).alias(f"rmse_{method}") for method, offset in offsets.items())))
    return one.select(F.inline(F.array(*(F.struct(F.lit(method).alias("method"), F.col(f"rmse_{method}").alias("rmse"))
                                         for method in offsets))))


# Reference SQL (DuckDB) over the raw tables.
RESIDUALS_CTE = BIAS_CTE + """,
res AS (SELECT t.user_id, t.rated_at, t.genres,
               t.rating - (SELECT avg(rating) FROM train) - rie.b_i - rue.b_u AS residual
        FROM train t JOIN rie USING (movie_id) JOIN rue USING (user_id)),
g AS (SELECT user_id, residual, unnest(list_distinct(string_split(genres, '|'))) AS genre
      FROM res WHERE genres != '(no genres listed)')"""
GENRE_EFFECTS_SQL = "WITH " + RESIDUALS_CTE + """
SELECT genre, count(*) AS n, avg(residual) AS b_g FROM g WHERE genre != '' GROUP BY genre"""
USER_GENRE_EFFECTS_SQL = "WITH " + RESIDUALS_CTE + """
SELECT user_id, genre, count(*) AS n, sum(residual) / (count(*) + 5) AS b_ug
FROM g WHERE genre != '' GROUP BY user_id, genre"""
TIME_EFFECTS_SQL = "WITH " + RESIDUALS_CTE + """,
w AS (SELECT CAST(date_trunc('week', rated_at) AS DATE) AS week, residual
      FROM res WHERE epoch(rated_at) != 0)
SELECT a.week, a.n, avg(w.residual) AS b_t
FROM (SELECT week, count(*) AS n FROM w GROUP BY week) a
     JOIN w ON w.week BETWEEN a.week - 28 AND a.week + 28
GROUP BY a.week, a.n"""

CONTEXT_MODEL_SQL = "WITH " + RESIDUALS_CTE + """,
bg AS (SELECT genre, avg(residual) AS b_g FROM g GROUP BY 1),
bug AS (SELECT user_id, genre, sum(residual) / (count(*) + 5) AS b_ug FROM g GROUP BY ALL),
w AS (SELECT CAST(date_trunc('week', rated_at) AS DATE) AS week, residual FROM res WHERE epoch(rated_at) != 0),
bt AS (SELECT a.week, avg(w.residual) AS b_t FROM (SELECT DISTINCT week FROM w) a
              JOIN w ON w.week BETWEEN a.week - 28 AND a.week + 28 GROUP BY 1),
s AS (SELECT t.user_id, t.movie_id, m.rated_at, m.genres,
             t.rating - (SELECT avg(rating) FROM train) - rie.b_i - rue.b_u AS e
      FROM test t JOIN m ON m.user_id = t.user_id AND m.movie_id = t.movie_id
           JOIN rie ON rie.movie_id = t.movie_id JOIN rue ON rue.user_id = t.user_id),
sg AS (SELECT user_id, movie_id, avg(coalesce(b_g, 0)) AS b_g, avg(coalesce(b_ug, 0)) AS b_ug
       FROM (SELECT user_id, movie_id, unnest(list_distinct(string_split(genres, '|'))) AS genre
             FROM s WHERE genres != '(no genres listed)')
            LEFT JOIN bg USING (genre) LEFT JOIN bug USING (user_id, genre)
       WHERE genre != '' GROUP BY ALL),
x AS (SELECT e, coalesce(b_g, 0) AS b_g, coalesce(b_ug, 0) AS b_ug, coalesce(b_t, 0) AS b_t
      FROM s LEFT JOIN sg USING (user_id, movie_id)
           LEFT JOIN bt ON epoch_us(rated_at) != 0 AND bt.week = CAST(date_trunc('week', rated_at) AS DATE))
SELECT 'regularized' AS method, sqrt(avg(e * e)) AS rmse FROM x
UNION ALL SELECT 'genre', sqrt(avg((e - b_g) ** 2)) FROM x
UNION ALL SELECT 'time', sqrt(avg((e - b_t) ** 2)) FROM x
UNION ALL SELECT 'user_genre', sqrt(avg((e - b_ug) ** 2)) FROM x"""
