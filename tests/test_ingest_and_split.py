"""Validation, deduplication, schema checks and split laws on small rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ratecraft.functions import dense_index
from ratecraft.operators import ingest, split
from ratecraft.sources import SchemaMismatch, files_stamp, load_ratings, read_raw_ratings
from ratecraft.sources.schema import RAW_RATINGS_SCHEMA

T0 = dt.datetime(2005, 1, 1)
T1 = dt.datetime(2006, 1, 1)

# Made-up export rows: repeats, re-ratings, ties and invalid ratings.
RAW = [
    (1, 1, 10, 4.0, T0, "A (1990)", "Drama"),
    (1, 1, 10, 4.0, T0, "A (1990)", "Drama"),      # exact copy
    (2, 1, 10, 3.0, T1, "A (1990)", "Drama"),      # later re-rating wins
    (3, 1, 20, 2.0, None, "B (1991)", None),       # null time counts as earliest
    (4, 1, 20, 1.0, T0, "B (1991)", None),
    (5, 2, 10, 4.5, T0, " A (1990)", "Drama"),     # tie on time: higher rating wins
    (6, 2, 10, 3.5, T0, "A (1990)", "Drama"),
    (7, 2, 20, 5.0, T0, None, "Comedy"),           # tie on everything but x
    (8, 2, 20, 5.0, T0, "B (1991)", "Comedy"),
    (9, 3, 30, None, T0, "C (1992)", "Horror"),    # null rating
    (10, 3, 30, 5.5, T0, "C (1992)", "Horror"),    # out of range
    (11, 3, 30, 3.7, T0, "C (1992)", "Horror"),    # not a half step
    (12, 3, 30, 0.0, T0, "C (1992)", "Horror"),    # out of range
    (12, 3, 30, 0.0, T0, "C (1992)", "Horror"),    # repeated invalid row
    (13, 4, 40, 0.5, dt.datetime(1970, 1, 1), "D (1993)", "(no genres listed)"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(RAW, RAW_RATINGS_SCHEMA)


def test_clean_keeps_one_row_per_pair_by_the_rules(raw):
    m = {(r.user_id, r.movie_id): r for r in ingest.clean_ratings(raw).collect()}
    assert set(m) == {(1, 10), (1, 20), (2, 10), (2, 20), (4, 40)}
    assert m[(1, 10)].rating == 3.0
    assert m[(1, 20)].rating == 1.0
    assert m[(2, 10)].rating == 4.5 and m[(2, 10)].title == " A (1990)"
    assert m[(2, 20)].title is None  # smaller x wins before the title is looked at


def test_clean_is_idempotent(raw):
    once = ingest.clean_ratings(raw)
    again = ingest.clean_ratings(once.withColumn("x", F.lit(0).cast("bigint")))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, again.collect()))


def test_quarantine_lists_every_bad_row_with_its_reason(raw):
    q = ingest.quarantine(raw, "modelling_ratings").collect()
    reasons = sorted((r.x, r.reason) for r in q)
    assert reasons == [(9, "null_rating"), (10, "out_of_range"), (11, "not_half_step"),
                       (12, "out_of_range"), (12, "out_of_range")]
    valid = raw.filter(ingest.is_valid_rating("rating")).count()
    assert valid + len(q) == raw.count()


def test_warm_flags_and_cold_rows(spark, raw):
    m = ingest.clean_ratings(raw)
    hold = spark.createDataFrame([
        (1, 1, 20, 4.0, T0, "B", "x"),   # warm, also in M
        (2, 9, 10, 4.0, T0, "A", "x"),   # cold user
        (3, 1, 99, 4.0, T0, "Z", "x"),   # cold movie
        (4, 9, 99, 4.0, T0, "Z", "x"),   # both cold
    ], RAW_RATINGS_SCHEMA)
    h = ingest.clean_holdout(hold, m)
    warm = {(r.user_id, r.movie_id): r.warm for r in h.collect()}
    assert warm == {(1, 20): True, (9, 10): False, (1, 99): False, (9, 99): False}
    cold = {(r.user_id, r.movie_id): (r.cold_user, r.cold_movie)
            for r in ingest.cold_holdout_rows(m, h).collect()}
    assert cold == {(9, 10): (True, False), (1, 99): (False, True), (9, 99): (True, True)}
    overlap = ingest.holdout_overlap(m, h).collect()
    assert [(r.user_id, r.movie_id, r.same_rating) for r in overlap] == [(1, 20, False)]


def test_duplicate_pairs(raw):
    rows = {(r.user_id, r.movie_id): r for r in ingest.duplicate_rating_pairs(raw).collect()}
    assert rows[(1, 10)].n_rows == 3 and rows[(1, 10)].n_distinct_rows == 2
    assert rows[(1, 10)].n_distinct_ratings == 2
    assert rows[(1, 20)].first_rated_at == T0 and rows[(1, 20)].last_rated_at == T0
    assert rows[(3, 30)].n_rows == 5 and rows[(3, 30)].n_distinct_ratings == 3
    assert (4, 40) not in rows


def _write(spark, df, name):
    path = os.path.join(tempfile.mkdtemp(prefix="ratecraft-src-"), name)
    df.write.parquet(path)
    return path


def test_schema_is_enforced(spark, raw):
    ok = _write(spark, raw.withColumn("extra", F.lit(1)), "ok.parquet")
    assert load_ratings(spark, ok).count() == raw.count()
    assert load_ratings(spark, ok).columns == ["user_id", "movie_id", "rating", "rated_at",
                                                "title", "genres"]
    missing = _write(spark, raw.drop("genres"), "missing.parquet")
    with pytest.raises(SchemaMismatch):
        read_raw_ratings(spark, missing)
    mistyped = _write(spark, raw.withColumn("user_id", F.col("user_id").cast("string")),
                      "mistyped.parquet")
    with pytest.raises(SchemaMismatch):
        read_raw_ratings(spark, mistyped)


@pytest.mark.parametrize("place", [0, 1, 2])
@pytest.mark.parametrize("spoil", [lambda df: df.drop("genres"),
                                   lambda df: df.withColumn("movie_id", F.col("movie_id").cast("int")),
                                   lambda df: df.withColumn("rated_at", F.col("rated_at").cast("timestamp_ntz"))],
                         ids=["missing", "mistyped", "local time"])
def test_one_bad_file_is_refused_wherever_it_stands(spark, raw, place, spoil):
    folder = tempfile.mkdtemp(prefix="ratecraft-parts-")
    for k in range(3):
        (spoil(raw) if k == place else raw).coalesce(1).write.parquet(os.path.join(folder, f"part-{k}"))
    with pytest.raises(SchemaMismatch, match=f"part-{place}"):
        load_ratings(spark, folder)


def test_new_files_are_noticed(spark, raw):
    path = _write(spark, raw, "grows.parquet")
    before = files_stamp(spark, path)
    assert before == files_stamp(spark, path) != files_stamp(spark, path + "-missing")
    raw.write.mode("append").parquet(path)
    assert files_stamp(spark, path) != before


def test_csv_source_reads_with_declared_types(spark, raw):
    path = os.path.join(tempfile.mkdtemp(prefix="ratecraft-csv-"), "r.csv")
    raw.write.option("header", True).csv(path)
    back = read_raw_ratings(spark, path, fmt="csv")
    assert back.schema == RAW_RATINGS_SCHEMA and back.count() == raw.count()


def _ids(n):
    return [(u, m, float(1 + (u * 7 + m) % 9) / 2) for u in range(1, n) for m in range(1, 9)]


def test_hash_split_is_a_partition_and_ignores_layout(spark):
    df = spark.createDataFrame(_ids(60), "user_id bigint, movie_id bigint, rating double")
    a = split.holdout_split(df)
    b = split.holdout_split(df.repartition(7).orderBy(F.rand(3)))
    key = lambda r: (r.user_id, r.movie_id)
    assert {key(r): r.held_out for r in a.collect()} == {key(r): r.held_out for r in b.collect()}
    train, held = split.train_rows(a).count(), split.held_out_rows(a).count()
    assert train + held == df.count() and 0 < held < train
    example = spark.createDataFrame([(17, 296)], "user_id bigint, movie_id bigint")
    got = example.select(split.holdout_hash(1)).first()[0]
    import hashlib
    assert got == hashlib.md5(b"1:17:296").hexdigest()


def test_warm_start_filter_keeps_only_known_ids(spark):
    schema = "user_id bigint, movie_id bigint, rating double"
    train = spark.createDataFrame([(1, 10, 3.0), (2, 20, 4.0)], schema)
    held = spark.createDataFrame([(1, 20, 1.0), (3, 10, 2.0), (1, 30, 2.0)], schema)
    got = [(r.user_id, r.movie_id) for r in split.warm_start_filter(held, train).collect()]
    assert got == [(1, 20)]


def test_stratified_split_takes_exact_sizes(spark):
    df = spark.createDataFrame(_ids(300), "user_id bigint, movie_id bigint, rating double")
    out = split.stratified_split(df)
    sizes = {r.stratum: (r.n, r.k) for r in out.groupBy("stratum").agg(
        F.count("*").alias("n"), F.sum(F.col("held_out").cast("int")).alias("k")).collect()}
    import math
    assert all(k == math.ceil(n / 10) for n, k in sizes.values())
    assert sum(n for n, _ in sizes.values()) == df.count()
    # The held-out rows are the smallest hashes of each stratum.
    hashed = out.withColumn("h", split.holdout_hash(1)).collect()
    for s in sizes:
        rows = sorted((r for r in hashed if r.stratum == s), key=lambda r: r.h)
        k = sizes[s][1]
        assert all(r.held_out for r in rows[:k]) and not any(r.held_out for r in rows[k:])


def test_single_valued_ratings_form_one_stratum(spark):
    df = spark.createDataFrame([(u, 1, 4.0) for u in range(25)],
                               "user_id bigint, movie_id bigint, rating double")
    out = split.stratified_split(df).collect()
    assert {r.stratum for r in out} == {1} and sum(r.held_out for r in out) == 3


def test_dense_index_follows_id_order(spark):
    ids = [5_000_000_000, 3, 3, 17, 2**40]
    df = spark.createDataFrame([(i,) for i in ids], "user_id bigint")
    got = {r.user_id: r.user_index for r in
           dense_index(df, "user_id", "user_index", ids_per_partition=2).collect()}
    assert got == {3: 0, 17: 1, 5_000_000_000: 2, 2**40: 3}


def test_csv_source_refuses_a_missing_column(spark, raw):
    path = os.path.join(tempfile.mkdtemp(prefix="ratecraft-csv-"), "r.csv")
    raw.drop("title").write.option("header", True).csv(path)
    with pytest.raises(SchemaMismatch):
        read_raw_ratings(spark, path, fmt="csv")


def test_title_variants_mark_the_most_common_spelling(spark, raw):
    rows = {(r.movie_id, r.title): (r.n_rows, r.canonical)
            for r in ingest.movie_title_variants(raw).collect()}
    assert rows[(10, "A (1990)")] == (4, True)
    assert rows[(10, " A (1990)")] == (1, False)
    assert rows[(20, "B (1991)")] == (3, True) and rows[(20, None)] == (1, False)
    assert all(movie in (10, 20) for movie, _ in rows)
