"""Features, new-movie estimates, gains and the stream monitor against plain versions on made-up ratings."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratecraft.operators import diagnosis, feature_model, new_movies
from ratecraft.operators.bias import BiasModel
from ratecraft.operators.rating_features import rating_features
from ratecraft.plans.workspace import Workspace
from ratecraft.sources.schema import FEED_SCHEMA
from ratecraft.streaming.feed_stream import DAILY_ERRORS, FeedStreamJob

SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp, genres string"
UTC = dt.timezone.utc
GENRES = ["Action|Comedy", "Comedy", "Comedy|Drama|Drama", "Drama", "(no genres listed)", None, "Western"]


def made_up(n=700, users=25, movies=40, seed=3):
    """Ratings with many equal times, one movie that all rate, and rows without a time or genres."""
    rng, rows = random.Random(seed), {}
    for _ in range(n):
        user, movie = rng.randrange(users), rng.choice([0, rng.randrange(movies)])
        at = dt.datetime(2001, 1, rng.randrange(1, 6), 23, 59, rng.randrange(3), rng.choice([0, 1]), UTC)
        at = rng.choice([at] * 20 + [None, dt.datetime(1970, 1, 1, tzinfo=UTC)])
        rows[user, movie] = (user, movie, rng.randrange(1, 11) / 2, at, GENRES[movie % len(GENRES)])
    return list(rows.values())


def kinds(text):
    return set() if text in (None, "(no genres listed)") else set(text.split("|"))


def test_features_see_only_earlier_ratings(spark):
    rows = made_up()
    timed = [r for r in rows if r[3] and r[3].year > 1970]
    got = {(r.user_id, r.movie_id): tuple(r)[4:] for r in rating_features(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(timed)
    for user, movie, _, at, genres in timed:
        want = []
        for same in (lambda r: r[0] == user, lambda r: r[1] == movie,
                     lambda r: r[0] == user and kinds(r[4]) & kinds(genres)):
            past = [r[2] for r in timed if r[3] < at and same(r)]
            want += [len(past), pytest.approx(sum(past) / len(past)) if past else None]
        assert list(got[user, movie]) == want


def test_later_ratings_change_no_earlier_features(spark):
    ratings = spark.createDataFrame(made_up(), SCHEMA)
    early = F.col("rated_at") < F.lit(dt.datetime(2001, 1, 4, tzinfo=UTC))
    cut = {tuple(r) for r in rating_features(ratings.filter(early)).collect()}
    assert cut == {tuple(r) for r in rating_features(ratings).filter(early).collect()} and cut


def test_feature_model_beats_the_mean_on_newer_ratings(spark):
    rng = random.Random(5)
    rows = [(u, m, min(5.0, max(0.5, round(2 * (1 + u % 5 * 0.6 + m % 3 * 0.5 + rng.random())) / 2)),
             dt.datetime(2001, 1, 1, tzinfo=UTC) + dt.timedelta(minutes=rng.randrange(90000)), GENRES[m % len(GENRES)])
            for u in range(60) for m in range(30)]
    old, new = feature_model.split_by_time(rating_features(spark.createDataFrame(rows, SCHEMA), "genres"))
    times = sorted(r[3] for r in rows)
    assert new.count() == sum(t >= times[len(rows) * 9 // 10] for t in times)
    mu = old.agg(F.avg("rating")).first()[0]
    scored = feature_model.predict(feature_model.fit(old, mu), new, mu).collect()
    assert all(math.isfinite(r.prediction) for r in scored)
    assert sum((r.rating - r.prediction) ** 2 for r in scored) < 0.5 * sum((r.rating - mu) ** 2 for r in scored)


def test_equal_times_leave_nothing_to_fit(spark):
    at = dt.datetime(2001, 1, 1, tzinfo=UTC)
    rows = spark.createDataFrame([(u, 1, 3.0, at, None) for u in range(20)], SCHEMA)
    old, new = feature_model.split_by_time(rows)
    assert (old.count(), new.count()) == (0, 20)
    old, new = feature_model.split_by_time(rows.limit(0))
    assert (old.count(), new.count()) == (0, 0)


def test_trait_weights_minimise_the_penalized_error(spark):
    rng = random.Random(8)
    movies = [(m, rng.choice([None, 1987, 1994, 1999, 2003]), GENRES[m % len(GENRES)], rng.uniform(-1, 1)) for m in range(50)]
    effects = spark.createDataFrame([(m, b) for m, _, _, b in movies[:40]], "movie_id bigint, b_i double")
    traits = new_movies.with_traits(spark.createDataFrame([m[:3] for m in movies],
                                                          "movie_id bigint, release_year int, genres string"))
    weights = new_movies.trait_weights(effects, traits)
    names = [["constant", *(f"genre {g}" for g in kinds(genres)), *([f"decade {year // 10 * 10}"] if year else [])]
             for _, year, genres, _ in movies]
    columns = sorted({n for row in names[:40] for n in row})
    x = np.array([[float(c in row) for c in columns] for row in names])
    # The penalty as further rows of an ordinary least squares problem.
    ridge = np.diag([0.0 if c == "constant" else math.sqrt(4.5) for c in columns])
    want = np.linalg.lstsq(np.vstack([x[:40], ridge]), np.array([m[3] for m in movies[:40]] + [0.0] * len(columns)), rcond=None)[0]
    assert dict(map(tuple, weights.collect())) == {c: pytest.approx(w, abs=1e-9) for c, w in zip(columns, want)}

    rows = spark.createDataFrame([(1, 45, 4.0), (2, 45, 3.0), (1, 3, 5.0)], "user_id bigint, movie_id bigint, rating double")
    users = spark.createDataFrame([(1, 0.25)], "user_id bigint, b_u double")
    got = {(r.user_id, r.movie_id): r.prediction
           for r in new_movies.predict_new_movies(rows, 3.5, effects, users, traits, weights).collect()}
    assert got == {(1, 45): pytest.approx(3.75 + x[45] @ want), (2, 45): pytest.approx(3.5 + x[45] @ want)}


def test_gain_has_an_error_only_with_several_users(spark):
    schema = "user_id bigint, rating double, mean double, better double"
    rows = [(1, 4.0, 3.0, 4.0), (1, 2.0, 3.0, 3.0), (2, 5.0, 3.0, 4.0)]      # gains 1, 0 and 3
    got = diagnosis.leaderboard_gains(spark.createDataFrame(rows, schema), [("better", "mean")]).first()
    gain = 4 / 3
    error = math.sqrt(2 / 1 * ((1 - 2 * gain) ** 2 + (3 - gain) ** 2)) / 3
    assert tuple(got) == ("better", "mean", *map(pytest.approx, (gain, error, gain - 1.96 * error, gain + 1.96 * error)))
    one = diagnosis.leaderboard_gains(spark.createDataFrame(rows[:2], schema), [("better", "mean")]).first()
    assert tuple(one) == ("better", "mean", 0.5, None, None, None)
    none = diagnosis.leaderboard_gains(spark.createDataFrame([], schema), [("better", "mean")]).first()
    assert tuple(none) == ("better", "mean", None, None, None, None)


def test_bands_start_at_powers_of_ten(spark):
    sizes = spark.createDataFrame([(n,) for n in (1, 9, 10, 99, 100, 12345)], "n bigint")
    assert [r[0] for r in sizes.select(diagnosis.size_band("n")).collect()] == ["1", "1", "10", "10", "100", "10000"]


def test_monitor_is_the_same_in_any_order_and_after_a_replay(spark, tmp_path):
    model = BiasModel(3.0, spark.createDataFrame([(1, 0.5)], "movie_id bigint, b_i double"),
                      spark.createDataFrame([(7, -0.5)], "user_id bigint, b_u double"))
    day = [dt.datetime(2012, 1, d, 23, 59, tzinfo=UTC) for d in (1, 2, 3)]
    # Event 1 arrives again a day later, event 4 is no rating, and event 5 has an invalid one.
    events = [(1, 7, 1, "rate", 4.0, day[0], day[1]), (1, 7, 1, "rate", 4.0, day[0], day[0]),
              (2, 8, 1, " RATE", 2.0, day[0], day[0]), (3, 7, 2, "rate", 5.0, day[0], day[2]),
              (4, 7, 1, "delete", None, day[0], day[2]), (5, 7, 1, "rate", 50.0, day[0], day[1])]
    results = []
    for name, order in (("forward", [events[:2], events[2:], events[2:]]), ("backward", [events[3:], events[1:3], events[:1]])):
        job = FeedStreamJob(Workspace(spark, name, str(tmp_path)), name, [DAILY_ERRORS], buckets=2, model=model)
        for k, batch in enumerate(order):
            job.process_batch(spark.createDataFrame(batch, FEED_SCHEMA), k)
        results.append(sorted(map(tuple, job.read(DAILY_ERRORS).collect())))
    assert results[0] == results[1] == [
        (dt.date(2012, 1, 1), 2, 1, pytest.approx((1.0 - 1.5) / 2), pytest.approx(math.sqrt((1 + 2.25) / 2))),
        (dt.date(2012, 1, 3), 1, 1, pytest.approx(2.5), pytest.approx(2.5))]
