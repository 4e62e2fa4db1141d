"""Bias models on an eight-row fixture whose answers are exact fractions."""

from __future__ import annotations

from fractions import Fraction as Fr
import math

import pytest

from ratecraft.operators import bias, histogram, profile

TRAIN = [(1, 10, 5.0), (1, 20, 3.0), (1, 30, 4.0), (2, 10, 4.0), (2, 20, 2.0),
         (3, 10, 3.0), (3, 30, 2.0), (3, 40, 5.0)]
TEST = [(2, 30, 3.5), (3, 20, 2.0), (1, 40, 4.5)]
SCHEMA = "user_id bigint, movie_id bigint, rating double"


@pytest.fixture(scope="module")
def frames(spark):
    return spark.createDataFrame(TRAIN, SCHEMA), spark.createDataFrame(TEST, SCHEMA)


def _by_key(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def _close(a, b):
    return math.isclose(a, float(b), rel_tol=1e-12, abs_tol=1e-12)


def test_predictions_are_not_clipped(frames):
    train, test = frames
    mu = profile.mean_rating(train)
    items, users = bias.fit_regularized(train, mu, 0, 0)
    preds = {(r.user_id, r.movie_id): r.prediction
             for r in bias.predict_item_user(test, mu, items, users).collect()}
    assert preds[(1, 40)] > 5


def test_weighted_group_sizes(spark, frames):
    train, _ = frames
    row = profile.summary_stats(train, train).first()
    # 18/8 per movie and 22/8 per user, rounded half to even.
    assert row.weighted_n_per_movie == 2 and row.weighted_n_per_user == 3


def test_top_k_fans_out_over_rating_levels(spark, frames):
    train, _ = frames
    mu = profile.mean_rating(train)
    levels = profile.item_rating_levels(train.selectExpr("*", "CAST(NULL AS STRING) AS title"))
    top = bias.top_item_effects(bias.item_effects(train, mu), levels).collect()
    assert [r.movie_id for r in top[:4]] == [40, 10, 10, 10]


def test_raw_and_residual_user_offsets_differ(frames):
    train, _ = frames
    mu = profile.mean_rating(train)
    raw = _by_key(profile.user_deviation(train, mu), "user_id", "b_u")
    resid = _by_key(bias.user_effects(train, mu, bias.item_effects(train, mu)), "user_id", "b_u")
    assert _close(raw[1], Fr(1, 2)) and _close(resid[1], Fr(5, 6))


def test_degenerate_histogram_has_one_bin(spark):
    df = spark.createDataFrame([(2.0,)] * 5, "v double")
    rows = histogram.histogram(df, "v").collect()
    assert [(r.bin, r.lo, r.hi, r.n) for r in rows] == [(1, 2.0, 2.0, 5)]


def test_histogram_counts_add_up_and_keep_empty_bins(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 1, 2, 10, 10, 3]], "v double")
    rows = histogram.histogram(df, "v").collect()
    assert len(rows) == 30 and sum(r.n for r in rows) == 7
    assert rows[-1].n == 2 and rows[0].n == 1


def test_bias_model_cold_start_policies(spark, frames):
    train, _ = frames
    model = bias.BiasModel.fit(train, 1.0, 2.0)
    rows = spark.createDataFrame(TEST + [(9, 10, 4.0)], SCHEMA)
    assert model.predict(rows, "null").filter("prediction IS NULL").count() == 1
    assert model.predict(rows, "drop").count() == 3
    fallback = {(r.user_id, r.movie_id): r for r in model.predict(rows, "fallback").collect()}
    assert fallback[(9, 10)].cold and _close(fallback[(9, 10)].prediction, Fr(7, 2) + Fr(3, 8))
    with pytest.raises(ValueError):
        model.predict(rows, "zero")
