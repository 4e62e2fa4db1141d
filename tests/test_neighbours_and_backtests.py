"""Similar movies, yearly refits and top-list hits against plain versions on made-up ratings."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from ratecraft.operators import backtest

SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp"


def made_up(n=900, users=60, movies=25):
    """Ratings with a movie that most have rated, a user who rates everything, and a user without opinions."""
    rng, rows = random.Random(7), {}
    for k in range(n):
        user, movie = rng.randrange(users), int(movies * rng.random() ** 2)
        at = dt.datetime(rng.choice([1999, 2000, 2002, 2003]), 12, 31, 23, tzinfo=dt.timezone.utc)
        rows[user, movie] = (user, movie, rng.randrange(1, 11) / 2, rng.choice([at, at, at, None]))
    for movie in range(movies):
        rows[100, movie] = (100, movie, rng.randrange(1, 11) / 2, None)
        rows[101, movie] = (101, movie, 3.0, dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))
    rows[102, 0] = (102, 0, 5.0, None)
    return list(rows.values())


def plain_similarities(rows):
    mine = defaultdict(dict)
    for user, movie, rating, _ in rows:
        mine[user][movie] = rating
    vectors = defaultdict(dict)
    for user, own in mine.items():
        for movie, rating in own.items():
            vectors[movie][user] = rating - sum(own.values()) / len(own)
    size = {m: math.sqrt(sum(d * d for d in v.values())) for m, v in vectors.items()}
    return {(a, b): (sum(vectors[a][u] * vectors[b][u] for u in common) / (size[a] * size[b]), len(common))
            for a in vectors for b in vectors if a != b and size[a] * size[b] > 0
            for common in [vectors[a].keys() & vectors[b].keys()] if common}


def test_each_year_is_scored_by_the_years_before(spark):
    rows = made_up()
    got = {r.year: r for r in backtest.rolling_backtest(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sorted(got) == [2000, 2002, 2003]
    dated = [(u, m, r, at.year) for u, m, r, at in rows if at and at.year > 1970]
    for year in got:
        past, new = [x for x in dated if x[3] < year], [x for x in dated if x[3] == year]
        mu = sum(x[2] for x in past) / len(past)
        b_i, b_u = defaultdict(list), defaultdict(list)
        for _, movie, rating, _ in past:
            b_i[movie].append(rating - mu)
        b_i = {m: sum(v) / (len(v) + 4.5) for m, v in b_i.items()}
        for user, movie, rating, _ in past:
            b_u[user].append(rating - mu - b_i[movie])
        b_u = {u: sum(v) / (len(v) + 5) for u, v in b_u.items()}
        warm = [(r - mu, r - mu - b_i[m] - b_u[u]) for u, m, r, _ in new if m in b_i and u in b_u]
        r = got[year]
        assert (r.n_history, r.n_new, r.n_warm) == (len(past), len(new), len(warm))
        assert [r.rmse_mean, r.rmse_regularized] == pytest.approx(
            [math.sqrt(sum(e[k] ** 2 for e in warm) / len(warm)) for k in range(2)])


def test_later_years_change_no_earlier_row(spark):
    ratings = spark.createDataFrame(made_up(), SCHEMA)
    whole = {r.year: tuple(r) for r in backtest.rolling_backtest(ratings).collect()}
    cut = {r.year: tuple(r) for r in backtest.rolling_backtest(ratings.filter("year(rated_at) < 2003")).collect()}
    assert cut == {year: pytest.approx(row) for year, row in whole.items() if year < 2003}
    assert backtest.rolling_backtest(ratings.filter("year(rated_at) < 2000")).count() == 0


def test_years_without_warm_rows_have_no_error(spark):
    rows = [(1, 1, 3.0, dt.datetime(2000, 5, 1)), (2, 2, 4.0, dt.datetime(2001, 5, 1))]
    got = backtest.rolling_backtest(spark.createDataFrame(rows, SCHEMA)).collect()
    assert list(map(tuple, got)) == [(2001, 1, 1, 0, None, None)]
