"""Factor model laws, and plan shapes that matter at scale."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ratecraft.operators import bias, profile
from ratecraft.plans import queries
from ratecraft.plans.context import RatingData


@pytest.fixture(scope="module")
def data(spark, sf0001):
    return RatingData.of(spark, sf0001)


def test_top_unseen_by_effect_matches_brute_force(spark):
    users = spark.createDataFrame([(1, 0.1), (2, -0.2), (3, 0.0)], "user_id bigint, b_u double")
    movies = spark.createDataFrame([(m, float(m % 7) - m / 100) for m in range(1, 41)],
                                   "movie_id bigint, b_i double")
    rated_rows = [(1, m) for m in range(1, 41) if m % 7 >= 4] + [(2, 6), (2, 13)]
    rated = spark.createDataFrame(rated_rows, "user_id bigint, movie_id bigint")
    got = bias.top_unseen_by_effect(users, movies, rated, 3.0, k=10, first_window=10).collect()
    effects = {r.movie_id: r.b_i for r in movies.collect()}
    seen = set(rated_rows)
    for u, b_u in [(1, 0.1), (2, -0.2), (3, 0.0)]:
        order = sorted(effects, key=lambda m: (-round(effects[m], 9), m))
        want = [m for m in order if (u, m) not in seen][:10]
        mine = sorted((r for r in got if r.user_id == u), key=lambda r: r.rank)
        assert [r.movie_id for r in mine] == want
        assert [r.rank for r in mine] == list(range(1, 11))
        assert all(math.isclose(r.prediction, 3.0 + effects[r.movie_id] + b_u) for r in mine)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_prune_columns(data):
    plan = _plan(profile.item_popularity(data.train))
    assert "ReadSchema: struct<movie_id:bigint>" in plan


def _made_up_factors(users=40, movies=90, rank=4):
    """Vectors of very different lengths, some equal, one zero, and users who have rated much."""
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(movies, rank)) * rng.choice([0.1, 1, 5], (movies, 1))).astype(np.float32)
    vectors[7], vectors[8], vectors[9] = vectors[3], vectors[3], 0
    people = rng.normal(size=(users, rank)).astype(np.float32)
    rated = [(u, m) for u in range(users) for m in range(movies) if rng.random() < (0.2 if u else 0.95)]
    return people, vectors, rated


def test_group_sizes_avoid_windows_over_the_hot_movie(data):
    # A window partitioned by movie would put all of the hot movie's rows in one task.
    for df in (profile.attach_group_sizes(data.train), profile.summary_stats(data.train, data.m)):
        plan = _plan(df)
        assert "Window " not in plan and "Window(" not in plan
        assert "HashAggregate" in plan


def test_clean_table_dedupe_limits_before_the_shuffle(spark, data):
    from ratecraft.operators import ingest

    plan = _plan(ingest.clean_ratings(data.raw_modelling()))
    before_exchange = plan.split("Exchange")[-1]
    assert "WindowGroupLimit" in before_exchange
    assert "PushedFilters: [IsNotNull(rating), GreaterThanOrEqual(rating,0.5)" in plan
