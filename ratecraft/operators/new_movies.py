"""Estimated effects of movies that nobody has rated yet, from their genres and release decade.

The known movies' effects are explained by a constant and one weight per trait,
found by penalized least squares in which every movie counts once. What Spark
sums up are the entries of the normal equations: a row per pair of traits, so
the driver solves a system as large as the number of genres and decades,
however many movies there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.operators.bias import DEFAULT_ITEM_PENALTY
from ratecraft.operators.context import genre_list
from ratecraft.session import stored

CONSTANT = "constant"


def with_traits(catalogue: DataFrame) -> DataFrame:
    """``(movie_id, traits)``: the constant, ``genre ...`` for each genre and ``decade ...`` where the year is known."""
    none = F.array().cast("array<string>")
    genres = F.coalesce(F.transform(genre_list(), lambda g: F.concat(F.lit("genre "), g)), none)
    decade = F.concat(F.lit("decade "), (F.floor(F.col("release_year") / 10) * 10).cast("string"))
    return catalogue.select("movie_id", F.concat(F.array(F.lit(CONSTANT)), genres,
                                                 F.when(decade.isNotNull(), F.array(decade)).otherwise(none)).alias("traits"))


def trait_weights(movie_effects: DataFrame, traits: DataFrame, penalty: float = DEFAULT_ITEM_PENALTY) -> DataFrame:
    """``(trait, weight)`` minimising the squared error plus ``penalty`` times all squared weights but the constant."""
    movies = movie_effects.select("movie_id", "b_i").join(traits, "movie_id")
    pairs = (movies.select("b_i", "traits", F.explode("traits").alias("a")).select("b_i", "a", F.explode("traits").alias("b"))
             .groupBy("a", "b").agg(F.count("*").alias("n"), F.sum("b_i").alias("total")).collect())
    names = sorted({p.a for p in pairs})
    place = {name: k for k, name in enumerate(names)}
    left, right = np.zeros((len(names), len(names))), np.zeros(len(names))
    for p in pairs:
        left[place[p.a], place[p.b]] = p.n
        if p.a == p.b:
            right[place[p.a]] = p.total
    left += np.diag([0.0 if name == CONSTANT else penalty for name in names])
    weights = np.linalg.solve(left, right) if names else []
    return movie_effects.sparkSession.createDataFrame(
        [(name, float(w)) for name, w in zip(names, weights)], "trait string, weight double")


def predict_new_movies(rows: DataFrame, mu: float, movie_effects: DataFrame, user_effects: DataFrame,
                       traits: DataFrame, weights: DataFrame) -> DataFrame:
    """Predictions for the rows whose movie has no effect; unknown users and traits count as 0."""
    unrated = traits.join(movie_effects.select("movie_id"), "movie_id", "left_anti")
    # Stored, so that a join may split the rows of a new movie that many have rated.
    estimates = stored(unrated.select("movie_id", F.explode("traits").alias("trait")).join(weights, "trait", "left")
                       .groupBy("movie_id").agg(F.sum(F.coalesce("weight", F.lit(0.0))).alias("estimate")), "new-movies")
    return (rows.select("user_id", "movie_id", "rating").join(estimates, "movie_id")
            .join(user_effects.select("user_id", "b_u"), "user_id", "left")
            .select("user_id", "movie_id", "rating",
                    (F.lit(mu) + F.coalesce("b_u", F.lit(0.0)) + F.col("estimate")).alias("prediction")))
