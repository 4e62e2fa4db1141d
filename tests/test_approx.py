"""Approximate answers stay within their stated bounds of the exact ones."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ratecraft.plans import queries
from ratecraft.plans.context import RatingData


def test_distinct_counts_within_five_percent(spark, sf001):
    d = RatingData.of(spark, sf001)
    got = queries.approx_distinct_counts(spark, sf001).first()
    raw = d.raw_modelling()
    users = raw.select("user_id").distinct().count()
    movies = raw.select("movie_id").distinct().count()
    assert abs(got.approx_users - users) <= 0.05 * users
    assert abs(got.approx_movies - movies) <= 0.05 * movies


def test_quartiles_meet_the_rank_bound(spark, sf001):
    d = RatingData.of(spark, sf001)
    ratings = sorted(r[0] for r in d.m.select("rating").collect())
    n = len(ratings)
    rows = queries.approx_rating_quartiles(spark, sf001).orderBy("q").collect()
    assert [r.q for r in rows] == [0.25, 0.5, 0.75]
    values = [r.value for r in rows]
    assert values == sorted(values)
    for r in rows:
        assert r.value in set(ratings)
        below = sum(1 for v in ratings if v < r.value) / n
        at_or_below = sum(1 for v in ratings if v <= r.value) / n
        assert below <= r.q + 0.01 and at_or_below >= r.q - 0.01


def test_popular_movies_meet_the_share_bounds(spark, sf001):
    d = RatingData.of(spark, sf001)
    counts = {r.movie_id: r.n for r in
              d.m.groupBy("movie_id").agg(F.count("*").alias("n")).collect()}
    total = sum(counts.values())
    got = {r.movie_id: r.approx_n for r in queries.approx_popular_movies(spark, sf001).collect()}
    for movie, n in counts.items():
        if n >= 0.01 * total:
            assert movie in got
        if n < 0.005 * total:
            assert movie not in got
    for movie, approx_n in got.items():
        assert math.isclose(approx_n, counts[movie], rel_tol=0.01)
    hot = max(counts, key=counts.get)
    assert hot in got
