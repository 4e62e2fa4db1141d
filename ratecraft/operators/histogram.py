"""Equal-width histograms, returned as tables rather than drawn.

Values v (log10 of the input when ``log10`` is set) are cut into ``bins``
equal bins over [a, b] with a = min v and b = max v. Bin k covers
[a + (k-1)w, a + kw) and the last bin also holds b. A value's bin is
floor((v - a) / w), rounded to 9 decimals first, plus 1, capped at ``bins``.
Every bin is returned, empty ones with n = 0; lo and hi are the edges on the
original scale. When a = b there is a single bin holding every value.

Only the three scalars a, b and the count reach the driver; the binning is a
partial aggregation, so no value list is ever gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HISTOGRAM_SCHEMA = T.StructType([
    T.StructField("bin", T.IntegerType()),
    T.StructField("lo", T.DoubleType()),
    T.StructField("hi", T.DoubleType()),
    T.StructField("n", T.LongType()),
])

DEFAULT_BINS = 30


def histogram_sql(values_sql: str, column: str, log10: bool, bins: int = DEFAULT_BINS) -> str:
    """Reference SQL (DuckDB) for a histogram of ``column`` in ``values_sql``."""
    v = f"log10({column})" if log10 else column
    edge = "power(10, {e})" if log10 else "{e}"
    lo = edge.format(e="s.a + (g.bin - 1) * s.w")
    hi = edge.format(e="s.a + g.bin * s.w")
    one = edge.format(e="s.a")
    return f"""
WITH vals AS (SELECT {v} AS v FROM ({values_sql})),
s AS (SELECT min(v) AS a, max(v) AS b, (max(v) - min(v)) / {bins} AS w, count(*) AS n FROM vals),
binned AS (
  SELECT CAST(least(floor(round((v - s.a) / s.w, 9)) + 1, {bins}) AS INTEGER) AS bin, count(*) AS n
  FROM vals, s WHERE s.b > s.a GROUP BY 1),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, {bins} + 1))
SELECT g.bin, {lo} AS lo, {hi} AS hi, coalesce(binned.n, 0) AS n
FROM g CROSS JOIN s LEFT JOIN binned ON binned.bin = g.bin
WHERE s.b > s.a
UNION ALL
SELECT 1 AS bin, {one} AS lo, {one} AS hi, s.n AS n FROM s WHERE s.b = s.a
"""


def histogram(values: DataFrame, column: str, bins: int = DEFAULT_BINS,
              log10: bool = False) -> DataFrame:
    """``(bin, lo, hi, n)`` for the values of ``column`` (nulls are skipped)."""
    spark = values.sparkSession
    v = F.log10(column) if log10 else F.col(column).cast("double")
    vals = values.select(v.alias("v")).filter(F.col("v").isNotNull())
    stats = vals.agg(F.min("v").alias("a"), F.max("v").alias("b"),
                     F.count("*").alias("n")).first()
    a, b, n = stats["a"], stats["b"], stats["n"]
    to_scale = (lambda e: F.pow(F.lit(10.0), e)) if log10 else (lambda e: e)
    if not n:
        return spark.createDataFrame([], HISTOGRAM_SCHEMA)
    if a == b:
        edge = to_scale(F.lit(float(a)))
        return spark.range(1).select(F.lit(1).alias("bin"), edge.alias("lo"), edge.alias("hi"),
                                     F.lit(n).cast("bigint").alias("n"))
    width = (b - a) / bins
    bin_of = F.least(F.floor(F.round((F.col("v") - F.lit(a)) / F.lit(width), 9)) + 1,
                     F.lit(bins)).cast("int")
    counts = vals.groupBy(bin_of.alias("bin")).agg(F.count("*").alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    lo = F.lit(a) + (F.col("bin") - 1) * F.lit(width)
    hi = F.lit(a) + F.col("bin") * F.lit(width)
    # The grid has ``bins`` rows: a proven-small side.
    return (F.broadcast(grid).join(counts, "bin", "left")
            .select("bin", to_scale(lo).alias("lo"), to_scale(hi).alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
            .orderBy("bin"))
