"""Joins on movie_id split the rows of a movie that holds much of the data."""

from __future__ import annotations

import pytest

from ratecraft import session
from ratecraft.operators import bias, split

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


@pytest.fixture
def ratings(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield (spark.range(0, 60_000, 1, 8)
           .selectExpr("id user_id", "if(id % 2 = 0, 1, id % 500) movie_id", "cast(1 + id % 5 as double) rating"))
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize("limit, shuffled", [(500, False), (10, True)])
def test_few_counted_movies_spare_the_ratings_a_shuffle(spark, monkeypatch, limit, shuffled):
    """Also where the movie table is above the session's own limit for broadcasts."""
    monkeypatch.setattr(session, "ROWS_TO_SEND", limit)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        rows = spark.range(0, 6_000, 1, 4).selectExpr("id user_id", "id % 400 movie_id", "cast(1 + id % 5 as double) rating")
        scored = bias.predict_item(rows, 3.0, bias.item_effects(rows, 3.0))
        assert scored.count() == 6_000
        assert ("Exchange hashpartitioning(movie_id" in scored._jdf.queryExecution().executedPlan().toString()) == shuffled
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
