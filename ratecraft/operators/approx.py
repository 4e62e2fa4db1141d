"""Approximate answers in one cheap pass.

- distinct users and movies: HyperLogLog++ (``approx_count_distinct``) at
  1% relative standard deviation;
- rating quartiles: the Greenwald-Khanna summary behind
  ``percentile_approx``, whose answers are values of the data with a rank
  error of at most 1/accuracy;
- popular movies: one partial aggregation of counts per movie (map-side
  combined, so a hot movie costs one row per map task) and a threshold
  against the total, taken from the same per-movie table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUARTILES = [0.25, 0.5, 0.75]


def approx_distinct_counts(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    return raw.agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users"),
        F.approx_count_distinct("movie_id", rsd).cast("double").alias("approx_movies"))


def approx_rating_quartiles(m: DataFrame, accuracy: int = 10_000) -> DataFrame:
    qs = F.array(*[F.lit(q) for q in QUARTILES])
    values = m.agg(F.percentile_approx("rating", qs, accuracy).alias("v"))
    return values.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("v").alias("value"))))


def approx_popular_movies(m: DataFrame, share: float = 0.01) -> DataFrame:
    """Movies holding at least ``share`` of all rows, with their counts."""
    counts = m.groupBy("movie_id").agg(F.count("*").alias("n"))
    total = counts.agg(F.sum("n").alias("_total"))
    return (counts.crossJoin(F.broadcast(total))
            .filter(F.col("n") >= F.lit(share) * F.col("_total"))
            .select("movie_id", F.col("n").cast("double").alias("approx_n")))
