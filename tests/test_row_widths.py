"""Ratings are shuffled as narrow rows and not repeated for their genre lists."""

from __future__ import annotations

from ratecraft.operators import ingest
from ratecraft.operators.rating_features import rating_features
from ratecraft.plans import context
from ratecraft.plans.workspace import Workspace
from ratecraft.session import SMALL_SCAN


def below_shuffle(df, key):
    """The part of the plan that feeds the shuffle by ``key``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split(f"Exchange hashpartitioning({key}#", 1)[1]


def test_genre_history_repeats_no_rows_and_spans_batches(spark):
    rows = spark.range(400).selectExpr("id % 3 user_id", "id movie_id", "1 + id % 9 / 2 rating", "timestamp_seconds(1 + id div 7) rated_at",
                                       "element_at(array('Drama', 'Comedy|Drama', 'Comedy', null), cast(id % 4 + 1 as int)) genres")
    whole = rating_features(rows)
    assert "Generate" not in whole._jdf.queryExecution().executedPlan().toString()
    want = sorted(whole.collect())
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        assert sorted(rating_features(rows).collect()) == want
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_clean_tables_are_built_from_small_scans(spark, sf0001, tmp_path, monkeypatch):
    """Tasks that sort whole rows read little at a time; the session's own setting comes back."""
    key = "spark.sql.files.maxPartitionBytes"
    before, seen, clean = spark.conf.get(key), [], ingest.clean_ratings
    monkeypatch.setattr(ingest, "clean_ratings", lambda raw: seen.append(spark.conf.get(key)) or clean(raw))
    own = context.RatingData(spark, sf0001, "own")
    own.ws = Workspace(spark, sf0001, str(tmp_path))
    context.run_ingest(own)
    assert seen == [SMALL_SCAN, SMALL_SCAN]
    assert spark.conf.get(key) == before
    assert own.ws.read("clean_ratings").count() == clean(own.raw_modelling()).count()
    assert all("zstd" in file.name for file in tmp_path.glob("*/clean_ratings/part-*"))
