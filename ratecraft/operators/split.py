"""Reproducible train/test splits of the clean ratings M.

A row is held out when the MD5 hex of '<seed>:<user_id>:<movie_id>' sorts
below '1999999a' (about 10%). Membership is a pure function of the ids, so
it never depends on row order, partitioning or other rows.

The test set keeps only held-out rows whose user and movie both occur in
train (the warm-start filter); the rest are dropped, not returned to train.

The stratified split cuts M's ratings at their exact quartiles and holds out
exactly ceil(n_s / 10) rows with the smallest hashes in each stratum, without
a per-stratum window over all rows (see ``stratified_split``).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.functions.columns import HOLDOUT_THRESHOLD, holdout_hash
from ratecraft.operators.ingest import CLEAN_RATINGS_CTE
from ratecraft.session import stored_beside

KEY = ["user_id", "movie_id"]
SPLIT_SEED = 1

SPLIT_CTE = CLEAN_RATINGS_CTE + """,
split AS (
  SELECT *, md5('1:' || CAST(user_id AS VARCHAR) || ':' || CAST(movie_id AS VARCHAR)) < '1999999a'
            AS held_out
  FROM m),
train AS (SELECT user_id, movie_id, rating, rated_at, title, genres FROM split WHERE NOT held_out),
test AS (
  SELECT user_id, movie_id, rating FROM split
  WHERE held_out
    AND movie_id IN (SELECT movie_id FROM train)
    AND user_id IN (SELECT user_id FROM train))"""

HOLDOUT_SPLIT_SQL = ("WITH " + SPLIT_CTE
                     + "\nSELECT user_id, movie_id, rating, held_out FROM split")

WARM_START_FILTER_SQL = "WITH " + SPLIT_CTE + "\nSELECT * FROM test"

STRATIFIED_SPLIT_SQL = "WITH " + CLEAN_RATINGS_CTE + """,
q AS (SELECT quantile_cont(rating, [0.0, 0.25, 0.5, 0.75, 1.0]) AS c FROM m),
cuts AS (SELECT DISTINCT unnest(c) AS cut FROM q),
numbered AS (SELECT cut, row_number() OVER (ORDER BY cut) AS k FROM cuts),
bounds AS (SELECT a.k AS stratum, a.cut AS lo, b.cut AS hi
           FROM numbered a JOIN numbered b ON b.k = a.k + 1),
lowest AS (SELECT min(cut) AS c0 FROM cuts),
placed AS (
  SELECT m.user_id, m.movie_id, m.rating,
         CASE WHEN (SELECT count(*) FROM bounds) = 0 THEN 1
              ELSE (SELECT min(stratum) FROM bounds
                    WHERE m.rating <= hi AND (m.rating > lo OR m.rating = (SELECT c0 FROM lowest)))
         END AS stratum,
         md5('1:' || CAST(m.user_id AS VARCHAR) || ':' || CAST(m.movie_id AS VARCHAR)) AS h
  FROM m),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY h, user_id, movie_id) AS pos,
         count(*) OVER (PARTITION BY stratum) AS n_s
  FROM placed)
SELECT user_id, movie_id, rating, CAST(stratum AS INTEGER) AS stratum,
       pos <= ceil(n_s / 10.0) AS held_out
FROM ranked
"""


def holdout_split(m: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """M with ``held_out``; the columns of M are kept."""
    return m.withColumn("held_out", holdout_hash(seed) < F.lit(HOLDOUT_THRESHOLD))


def train_rows(split: DataFrame) -> DataFrame:
    return split.filter(~F.col("held_out")).drop("held_out")


def held_out_rows(split: DataFrame) -> DataFrame:
    return split.filter(F.col("held_out")).drop("held_out")


def warm_start_filter(held_out: DataFrame, train: DataFrame) -> DataFrame:
    """Held-out rows whose movie and whose user both occur in train.

    Two left-semi joins against the distinct ids of train. The movie ids are
    stored first, so adaptive execution can split the hot movie's rows.
    """
    movies = stored_beside(train.select("movie_id").distinct(), "movies")
    users = train.select("user_id").distinct()
    return (held_out.select(*KEY, "rating")
            .join(movies, "movie_id", "left_semi")
            .join(users, "user_id", "left_semi")
            .select(*KEY, "rating"))


def dropped_rows(held_out: DataFrame, train: DataFrame) -> DataFrame:
    """Held-out rows removed by the warm-start filter."""
    kept = warm_start_filter(held_out, train).select(*KEY)
    return held_out.join(kept, KEY, "left_anti")


def rating_cuts(m: DataFrame) -> list[float]:
    """Exact 0, 0.25, 0.5, 0.75 and 1 quantiles of the ratings, merged.

    ``percentile`` interpolates linearly at position q(n-1); its buffer is a
    count per distinct value, so the global aggregate stays small for
    star ratings. Only the five numbers reach the driver.
    """
    row = m.agg(F.percentile("rating", [0.0, 0.25, 0.5, 0.75, 1.0]).alias("c")).first()
    values = row["c"] or []
    return sorted(set(float(v) for v in values))


def assign_stratum(m: DataFrame, cuts: list[float]) -> DataFrame:
    """Stratum k holds ratings in (cut_k, cut_(k+1)], the first also the lowest cut."""
    if len(cuts) <= 1:
        return m.withColumn("stratum", F.lit(1))
    expr = None
    for k in range(1, len(cuts)):
        cond = F.col("rating") <= F.lit(cuts[k])
        expr = F.when(cond, F.lit(k)) if expr is None else expr.when(cond, F.lit(k))
    return m.withColumn("stratum", expr.otherwise(F.lit(None)).cast("int"))


def _prefix_length(n: int, rows_per_bucket: int = 4096) -> int:
    """Hex digits of hash prefix so that a prefix bucket holds few rows."""
    if n <= rows_per_bucket:
        return 1
    # At most 16**5 buckets per stratum, so the running totals of one stratum
    # stay a modest single-task window.
    return max(1, min(5, math.ceil(math.log(n / rows_per_bucket, 16))))


def stratified_split(m: DataFrame, seed: int = SPLIT_SEED, fraction: float = 0.1) -> DataFrame:
    """Exact per-stratum hash sample: ``(user_id, movie_id, rating, stratum, held_out)``.

    In stratum s of n_s rows, the ceil(fraction * n_s) rows with the smallest
    hash are held out. Instead of a row_number window per stratum (which
    would send each stratum, and so a quarter of the rows, to one task):

    1. count rows per (stratum, hash prefix) -- a small table;
    2. running totals over that table find, per stratum, the prefix bucket
       where the cut falls and how many rows to take inside it;
    3. only rows of those boundary buckets are ranked by full hash, each
       bucket in its own window partition.
    """
    cuts = rating_cuts(m)
    n = m.count()
    plen = _prefix_length(n)
    rows = (assign_stratum(m.select(*KEY, "rating"), cuts)
            .withColumn("_h", holdout_hash(seed))
            .withColumn("_p", F.substring("_h", 1, plen)))
    buckets = rows.groupBy("stratum", "_p").agg(F.count("*").alias("_c"))
    w = Window.partitionBy("stratum").orderBy("_p")
    buckets = (buckets
               .withColumn("_before", F.coalesce(F.sum("_c").over(
                   w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .withColumn("_n_s", F.sum("_c").over(Window.partitionBy("stratum")))
               .withColumn("_k", F.ceil(F.col("_n_s") * F.lit(fraction)))
               .withColumn("_take", F.least(F.greatest(F.col("_k") - F.col("_before"), F.lit(0)),
                                            F.col("_c")))
               .select("stratum", "_p", "_c", "_take"))
    tagged = rows.join(buckets, ["stratum", "_p"])
    whole = tagged.filter((F.col("_take") == 0) | (F.col("_take") == F.col("_c")))
    whole = whole.withColumn("held_out", F.col("_take") == F.col("_c"))
    partial = tagged.filter((F.col("_take") > 0) & (F.col("_take") < F.col("_c")))
    rank = F.row_number().over(
        Window.partitionBy("stratum", "_p").orderBy("_h", "user_id", "movie_id"))
    partial = partial.withColumn("held_out", rank <= F.col("_take"))
    cols = [*KEY, "rating", F.col("stratum").cast("int").alias("stratum"), "held_out"]
    return whole.select(*cols).unionByName(partial.select(*cols))
