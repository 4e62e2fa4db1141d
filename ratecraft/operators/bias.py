"""Additive bias models: global mean, movie effect, user effect.

With r the rating and sums over training rows::

    mu  = mean(r)
    b_i = sum(r - mu)       / (n_i + l_item)     per movie, fitted first
    b_u = sum(r - mu - b_i) / (n_u + l_user)     per user, on what b_i leaves
    prediction = mu + b_i + b_u                  (never clipped)

This is one sequential pass, not a joint ridge solve; zero penalties give
the plain means. Each fit is one aggregation keyed by movie or user with
map-side combine. The movie statistics are written first and counted: up to
some millions of movies go to every task, so that joins need no shuffle of
the ratings. A longer table is joined without a hint, where adaptive execution
splits the skewed partitions (the hot movie). It can only do so for stored tables.
User effects never carry a hint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.functions.columns import round9
from ratecraft.functions.ranking import global_position
from ratecraft.operators.split import SPLIT_CTE
from ratecraft.session import stored_beside

KEY = ["user_id", "movie_id"]

# Default penalties for the movie and the user effect.
DEFAULT_ITEM_PENALTY = 4.5
DEFAULT_USER_PENALTY = 5.0


def item_stats(train: DataFrame, mu: float) -> DataFrame:
    """Sufficient statistics per movie: ``n`` and ``s_i`` = sum(r - mu).

    Any movie penalty is then a division, so one aggregation serves a whole
    penalty grid.
    """
    return stored_beside(train.groupBy("movie_id")
                         .agg(F.count("*").alias("n"), F.sum(F.col("rating") - F.lit(mu)).alias("s_i")),
                         "movie-statistics")


def item_effects(train: DataFrame, mu: float, l_item: float = 0.0) -> DataFrame:
    """``(movie_id, n, b_i)`` with b_i = sum(r - mu) / (n + l_item)."""
    return (item_stats(train, mu)
            .select("movie_id", "n", (F.col("s_i") / (F.col("n") + F.lit(float(l_item))))
                    .alias("b_i")))


def user_effects(train: DataFrame, mu: float, movie_effects: DataFrame,
                 l_user: float = 0.0) -> DataFrame:
    """``(user_id, n, b_u)`` fitted on the residuals r - mu - b_i."""
    joined = train.select(*KEY, "rating").join(movie_effects.select("movie_id", "b_i"), "movie_id")
    return (joined.groupBy("user_id")
            .agg(F.count("*").alias("n"),
                 F.sum(F.col("rating") - F.lit(mu) - F.col("b_i")).alias("_s"))
            .select("user_id", "n", (F.col("_s") / (F.col("n") + F.lit(float(l_user))))
                    .alias("b_u")))


def predict_item(rows: DataFrame, mu: float, movie_effects: DataFrame) -> DataFrame:
    """mu + b_i for each row; rows without a movie effect get a null prediction."""
    return (rows.select(*KEY, "rating")
            .join(movie_effects.select("movie_id", "b_i"), "movie_id", "left")
            .select(*KEY, "rating", (F.lit(mu) + F.col("b_i")).alias("prediction")))


def predict_item_user(rows: DataFrame, mu: float, movie_effects: DataFrame,
                      user_effects_df: DataFrame) -> DataFrame:
    """mu + b_i + b_u for each row; a missing effect makes the prediction null."""
    return (rows.select(*KEY, "rating")
            .join(movie_effects.select("movie_id", "b_i"), "movie_id", "left")
            .join(user_effects_df.select("user_id", "b_u"), "user_id", "left")
            .select(*KEY, "rating",
                    (F.lit(mu) + F.col("b_i") + F.col("b_u")).alias("prediction")))


def predict_with_fallback(rows: DataFrame, mu: float, movie_effects: DataFrame,
                          user_effects_df: DataFrame) -> DataFrame:
    """mu + b_i + b_u with a missing effect counted as 0, and ``cold`` set."""
    joined = (rows.select(*KEY, "rating")
              .join(movie_effects.select("movie_id", "b_i"), "movie_id", "left")
              .join(user_effects_df.select("user_id", "b_u"), "user_id", "left"))
    return joined.select(
        *KEY, "rating",
        (F.lit(mu) + F.coalesce("b_i", F.lit(0.0)) + F.coalesce("b_u", F.lit(0.0)))
        .alias("prediction"),
        (F.col("b_i").isNull() | F.col("b_u").isNull()).alias("cold"))


def fit_regularized(train: DataFrame, mu: float, l_item: float = DEFAULT_ITEM_PENALTY,
                    l_user: float = DEFAULT_USER_PENALTY) -> tuple[DataFrame, DataFrame]:
    """Penalized movie and user effect tables."""
    b_i = item_effects(train, mu, l_item)
    b_u = user_effects(train, mu, b_i, l_user)
    return b_i, b_u


COLD_START_POLICIES = ("null", "drop", "fallback")


@dataclass
class BiasModel:
    """A fitted additive bias model: mu, movie effects and user effects.

    ``predict`` scores rows carrying ``user_id``, ``movie_id`` and ``rating``.
    Rows whose movie or user has no effect follow ``cold_start``: 'null'
    leaves the prediction null (so a strict RMSE is null too), 'drop'
    removes the row, and 'fallback' counts a missing effect as 0 and marks
    the row ``cold``.
    """
    mu: float
    movie_effects: DataFrame
    user_effects: DataFrame
    l_item: float = 0.0
    l_user: float = 0.0

    @classmethod
    def fit(cls, train: DataFrame, l_item: float = DEFAULT_ITEM_PENALTY,
            l_user: float = DEFAULT_USER_PENALTY, mu: float | None = None) -> "BiasModel":
        if mu is None:
            mu = float(train.agg(F.avg("rating")).first()[0])
        b_i, b_u = fit_regularized(train, mu, l_item, l_user)
        return cls(mu, b_i, b_u, l_item, l_user)

    def predict(self, rows: DataFrame, cold_start: str = "null") -> DataFrame:
        if cold_start not in COLD_START_POLICIES:
            raise ValueError(f"cold_start must be one of {COLD_START_POLICIES}")
        if cold_start == "fallback":
            return predict_with_fallback(rows, self.mu, self.movie_effects, self.user_effects)
        scored = predict_item_user(rows, self.mu, self.movie_effects, self.user_effects)
        if cold_start == "drop":
            scored = scored.filter(F.col("prediction").isNotNull())
        return scored


def top_item_effects(movie_effects: DataFrame, levels: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` rows of movie effects joined to every (title, rating) level.

    A movie fills one row per distinct level, so the ``k`` rows can repeat a
    movie. Ordered by b_i (9 decimals) descending, then movie_id, rating and
    title with null titles last; a top-k, not a full sort.
    """
    joined = movie_effects.select("movie_id", "b_i", "n").join(levels, "movie_id", "left")
    return (joined.orderBy(round9("b_i").desc(), F.col("movie_id").asc(),
                           F.col("rating").asc_nulls_last(), F.col("title").asc_nulls_last())
            .limit(k)
            .select("title", "b_i", "n", "rating", "movie_id"))


def bottom_user_effects(user_effects_df: DataFrame, levels: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` rows of user effects joined to every distinct rating, b_u ascending."""
    joined = user_effects_df.select("user_id", "b_u", "n").join(levels, "user_id", "left")
    return (joined.orderBy(round9("b_u").asc(), F.col("user_id").asc(),
                           F.col("rating").asc_nulls_last())
            .limit(k)
            .select("user_id", "b_u", "n", "rating"))


# Reference SQL (DuckDB) over the raw tables.
_MU = "(SELECT avg(rating) FROM train)"

# Effect tables over whichever ``train`` the preceding expressions define.
BIAS_BODY = f""",
ie AS (SELECT movie_id, count(*) AS n, avg(rating - {_MU}) AS b_i FROM train GROUP BY 1),
ue AS (SELECT t.user_id, count(*) AS n, avg(t.rating - {_MU} - ie.b_i) AS b_u
       FROM train t JOIN ie USING (movie_id) GROUP BY 1),
rie AS (SELECT movie_id, count(*) AS n, sum(rating - {_MU}) / (count(*) + 4.5) AS b_i
        FROM train GROUP BY 1),
rue AS (SELECT t.user_id, count(*) AS n, sum(t.rating - {_MU} - rie.b_i) / (count(*) + 5.0) AS b_u
        FROM train t JOIN rie USING (movie_id) GROUP BY 1)"""
BIAS_CTE = SPLIT_CTE + BIAS_BODY

ITEM_EFFECTS_SQL = "WITH " + BIAS_CTE + "\nSELECT * FROM ie"
USER_EFFECTS_SQL = "WITH " + BIAS_CTE + "\nSELECT * FROM ue"
REGULARIZED_ITEM_EFFECTS_SQL = "WITH " + BIAS_CTE + "\nSELECT * FROM rie"
REGULARIZED_USER_EFFECTS_SQL = "WITH " + BIAS_CTE + "\nSELECT * FROM rue"
PREDICT_ITEM_MODEL_SQL = "WITH " + BIAS_CTE + f"""
SELECT user_id, movie_id, rating, {_MU} + ie.b_i AS prediction
FROM test LEFT JOIN ie USING (movie_id)"""
PREDICT_ITEM_USER_MODEL_SQL = "WITH " + BIAS_CTE + f"""
SELECT user_id, movie_id, rating, {_MU} + ie.b_i + ue.b_u AS prediction
FROM test LEFT JOIN ie USING (movie_id) LEFT JOIN ue USING (user_id)"""
PREDICT_REGULARIZED_MODEL_SQL = "WITH " + BIAS_CTE + f"""
SELECT user_id, movie_id, rating, {_MU} + rie.b_i + rue.b_u AS prediction
FROM test LEFT JOIN rie USING (movie_id) LEFT JOIN rue USING (user_id)"""
TOP_ITEM_EFFECTS_SQL = "WITH " + BIAS_CTE + """
SELECT l.title, ie.b_i, ie.n, l.rating, ie.movie_id
FROM ie LEFT JOIN (SELECT DISTINCT movie_id, title, rating FROM m) l USING (movie_id)
ORDER BY round(ie.b_i, 9) DESC, ie.movie_id, l.rating NULLS LAST, l.title NULLS LAST
LIMIT 10"""
BOTTOM_USER_EFFECTS_SQL = "WITH " + BIAS_CTE + """
SELECT ue.user_id, ue.b_u, ue.n, l.rating
FROM ue LEFT JOIN (SELECT DISTINCT user_id, rating FROM m) l USING (user_id)
ORDER BY round(ue.b_u, 9), ue.user_id, l.rating NULLS LAST
LIMIT 10"""


def top_unseen_by_effect(users: DataFrame, movies: DataFrame, rated: DataFrame, mu: float,
                         k: int = 10, first_window: int = 32) -> DataFrame:
    """Per user, the ``k`` movies with the highest effect that the user has not rated.

    ``users`` is ``(user_id, b_u)``, ``movies`` is ``(movie_id, b_i)`` and
    ``rated`` the ``(user_id, movie_id)`` pairs to exclude. The ranking by
    b_i (9 decimals, descending, then movie_id) is the same for every user,
    so movies get one global position. A user's answer lies in the first
    ``k + c`` positions, where c counts the user's rated movies among them.
    Rounds look at the first T positions for the users still open: each
    user is paired with T positions (an equi-join on position against the
    T-row head of the ranking), rated pairs are removed with an anti join,
    and users with fewer than ``k`` unseen movies in the window move on to
    a round with a four times larger T, until the window holds every movie.
    The work per user is proportional to k plus its rated movies in the
    window, never to the number of movies.
    """
    ranked = global_position(movies.select("movie_id", "b_i"),
                             [round9("b_i").desc(), F.col("movie_id").asc()], "_pos")
    n_movies = ranked.count()
    remaining = users.select("user_id", "b_u")
    done = []
    window = max(first_window, k)
    while True:
        head = ranked.filter(F.col("_pos") < window)
        size = min(window, n_movies)
        pairs = (remaining.select("user_id", "b_u",
                                  F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                       F.lit(max(size - 1, 0)).cast("bigint")))
                                  .alias("_pos"))
                 .join(head, "_pos"))
        # Only rated pairs of the window's movies can remove a candidate.
        in_window = rated.select("user_id", "movie_id").join(
            head.select("movie_id"), "movie_id", "left_semi")
        unseen = pairs.join(in_window, ["user_id", "movie_id"], "left_anti")
        w = Window.partitionBy("user_id").orderBy("_pos")
        top = (unseen.withColumn("rank", F.row_number().over(w))
               .filter(F.col("rank") <= k)
               .withColumn("_found", F.count("*").over(Window.partitionBy("user_id")))
               .checkpoint())
        final = window >= n_movies
        finished = top if final else top.filter(F.col("_found") >= k)
        done.append(finished.select(
            "user_id", F.col("rank").cast("int").alias("rank"), "movie_id",
            (F.lit(mu) + F.col("b_i") + F.col("b_u")).alias("prediction")))
        if final:
            break
        short = top.filter(F.col("_found") < k).select("user_id").distinct()
        # Users with no unseen movie in the window have no row in ``top``.
        missing = remaining.select("user_id").join(top.select("user_id").distinct(),
                                                   "user_id", "left_anti")
        still = short.unionByName(missing)
        remaining = remaining.join(still, "user_id", "left_semi").checkpoint()
        if remaining.isEmpty():
            break
        window *= 4
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out
