"""Ranking helpers that stay distributed.

``first_per_key`` keeps one row per key by an explicit total order. It is a
row_number window filtered to 1, which Spark plans with a partial group
limit before the shuffle, so repeated keys shrink map-side.

``dense_index`` numbers distinct ids 0..n-1 in id order without a global
single-partition window: ids are range-partitioned, sorted within each
partition, numbered by position, and shifted by the running count of the
partitions before them (a table with one row per partition).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bits of monotonically_increasing_id() that hold the row's position within
# its partition; the bits above them hold the partition number.
_POSITION_BITS = 33


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first by ``order`` (which should be total)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank_in_key", F.row_number().over(w))
            .filter(F.col("_rank_in_key") == 1)
            .drop("_rank_in_key"))


def global_position(df: DataFrame, order: Sequence[Column], out: str,
                    rows_per_partition: int = 2_000_000) -> DataFrame:
    """``df`` with ``out``: the 0-based position of each row in ``order``.

    ``order`` should be total on ``df``. Rows are range-partitioned on the
    order, sorted within each partition and numbered by position there; the
    running count of the partitions before each one (a table with one row
    per partition, so small and safe to broadcast) shifts the numbers. The
    result is checkpointed, which fixes the assignment once computed.
    """
    n = df.count()
    n_parts = max(1, math.ceil(n / rows_per_partition))
    ranged = (df.repartitionByRange(n_parts, *order)
              .sortWithinPartitions(*order)
              .select("*",
                      F.spark_partition_id().alias("_part"),
                      (F.monotonically_increasing_id()
                       .bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))).alias("_in_part"))
              .checkpoint())
    sizes = ranged.groupBy("_part").agg(F.count("*").alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (ranged.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .withColumn(out, F.col("_offset") + F.col("_in_part"))
            .drop("_part", "_in_part", "_offset"))


def dense_index(ids: DataFrame, col: str, out: str,
                ids_per_partition: int = 2_000_000) -> DataFrame:
    """Distinct values of ``col`` with ``out``: the number of smaller values.

    The index is an int, so it fits the 32-bit ids that ALS requires.
    """
    distinct = ids.select(col).distinct()
    placed = global_position(distinct, [F.col(col).asc()], out, ids_per_partition)
    n = placed.count()
    if n > 2**31 - 1:
        raise ValueError(f"{n} distinct values of {col} do not fit a 32-bit index")
    return placed.select(col, F.col(out).cast("int").alias(out))
