"""Scalar column expressions. All are built-in Spark functions, so they run
inside whole-stage code generation; none is a Python UDF."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ratings are stars from 0.5 to 5 in half steps.
MIN_RATING = 0.5
MAX_RATING = 5.0

# Rows whose hash falls below this text are held out: about 10% of the
# 16**8 eight-digit prefixes (0x1999999a / 0x100000000 = 0.1).
HOLDOUT_THRESHOLD = "1999999a"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_rating(rating: str | Column = "rating") -> Column:
    """True when the rating is not null, within [0.5, 5] and a half step."""
    r = _col(rating)
    return F.coalesce(
        (r >= MIN_RATING) & (r <= MAX_RATING) & (r * 2 == F.floor(r * 2)),
        F.lit(False))


def valid_rating_filter(rating: str | Column = "rating") -> Column:
    """``is_valid_rating`` for filters: null counts as false there, and the
    plain range comparisons are pushed down to the Parquet scan."""
    r = _col(rating)
    return r.isNotNull() & (r >= MIN_RATING) & (r <= MAX_RATING) & (r * 2 == F.floor(r * 2))


def rejection_reason(rating: str | Column = "rating") -> Column:
    """Why a rating fails validation, or null when it is valid."""
    r = _col(rating)
    return (F.when(r.isNull(), F.lit("null_rating"))
            .when((r < MIN_RATING) | (r > MAX_RATING) | F.isnan(r), F.lit("out_of_range"))
            .when(r * 2 != F.floor(r * 2), F.lit("not_half_step")))


def holdout_hash(seed: int, user: str | Column = "user_id",
                 movie: str | Column = "movie_id") -> Column:
    """Lower-case hex MD5 of '<seed>:<user>:<movie>' with decimal ids.

    Depends only on the two ids, so membership in a split never depends on
    row order or partitioning.
    """
    return F.md5(F.concat_ws(":", F.lit(str(seed)), _col(user).cast("string"),
                             _col(movie).cast("string")))


def canonical_action(action: str | Column = "action") -> Column:
    """Action trimmed of surrounding white space and lower-cased."""
    return F.lower(F.regexp_replace(_col(action), r"^\s+|\s+$", ""))


def round9(c: str | Column) -> Column:
    """Round to 9 decimals before comparing or sorting computed doubles."""
    return F.round(_col(c), 9)
