"""What was known about a rating's user and movie just before it was given.

Ratings with equal times never see each other. A user rates a movie once, so a
user's history fits one task; a movie's may hold a large share of all rows.
Movie histories are therefore summed per day first, and only rows of one
movie and day are put in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.operators.context import genre_list
from ratecraft.operators.ingest import CLEAN_RATINGS_CTE
from ratecraft.session import stored

FEATURES = ["n_user", "mean_user", "n_movie", "mean_movie", "n_user_genre", "mean_user_genre"]


def _movie_history(rows: DataFrame) -> DataFrame:
    """Add ``n_movie`` and ``mean_movie``."""
    days = rows.groupBy("movie_id", "day").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    before = Window.partitionBy("movie_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    # Stored, so that a join may split the hot movie's rows.
    days = stored(days.select("movie_id", "day", F.sum("n").over(before).alias("n_days"),
                              F.sum("total").over(before).alias("total_days")), "movie-days")
    same_day = Window.partitionBy("movie_id", "day").orderBy("micros").rangeBetween(Window.unboundedPreceding, -1)
    n = F.coalesce("n_days", F.lit(0)) + F.col("n_today")
    total = F.coalesce("total_days", F.lit(0.0)) + F.coalesce("total_today", F.lit(0.0))
    return (rows.withColumns({"n_today": F.count("*").over(same_day), "total_today": F.sum("rating").over(same_day)})
            .join(days, ["movie_id", "day"])
            .withColumns({"n_movie": n, "mean_movie": F.when(n > 0, total / n)})
            .drop("n_days", "total_days", "n_today", "total_today"))


def _count_alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``n_user_genre`` and ``mean_user_genre`` to rows ordered by user and time.

    Keeps a count and a sum per genre list of the present user. Ratings of one
    time are added once that time is over.
    """
    genres = cache(lambda text: frozenset(filter(None, text.split("|"))))
    user, now, seen, same_time = object(), None, {}, []
    for batch in batches:
        counts, means = [], []
        for who, at, rating, text in zip(*(batch.column(c).to_pylist() for c in ("user_id", "micros", "rating", "kinds"))):
            if who != user:
                user, now, seen, same_time = who, at, {}, []
            elif at != now:
                for kinds, given in same_time:
                    n, total = seen.get(kinds, (0, 0.0))
                    seen[kinds] = n + 1, total + given
                now, same_time = at, []
            own = genres(text)
            alike = [past for kinds, past in seen.items() if not own.isdisjoint(kinds)]
            n = sum(past[0] for past in alike)
            counts.append(n)
            means.append(sum(past[1] for past in alike) / n if n else None)
            same_time.append((own, rating))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64()), pa.array(means, pa.float64())],
                                         [*batch.schema.names, "n_user_genre", "mean_user_genre"])


def _user_history(rows: DataFrame) -> DataFrame:
    """Add the user's counts and means, over all movies and over those that share a genre.

    Each user's rows pass through one task in order of time, so no row is
    repeated for the genre lists that it counts towards.
    """
    earlier = Window.partitionBy("user_id").orderBy("micros").rangeBetween(Window.unboundedPreceding, -1)
    rows = (rows.repartition("user_id")
            .withColumns({"n_user": F.count("*").over(earlier), "mean_user": F.avg("rating").over(earlier)})
            .sortWithinPartitions("user_id", "micros"))
    added = T.StructType().add("n_user_genre", "long").add("mean_user_genre", "double")
    return rows.mapInArrow(_count_alike, T.StructType(rows.schema.fields + added.fields))


def rating_features(ratings: DataFrame, *also: str) -> DataFrame:
    """One row per rating with a time; null times and those of a reset clock are left out.

    Counts and means cover the ratings given strictly earlier by the same user, to
    the same movie, and by the same user to movies that share a genre. A mean
    without ratings is null. A row without genres shares none. ``also`` names
    further columns to keep.
    """
    rows = (ratings.filter(F.unix_micros("rated_at") != 0)
            .select("user_id", "movie_id", "rating", "rated_at", *also, F.unix_micros("rated_at").alias("micros"),
                    F.floor(F.unix_seconds("rated_at") / 86400).alias("day"),
                    F.concat_ws("|", genre_list()).alias("kinds")))
    return _user_history(_movie_history(rows)).select("user_id", "movie_id", "rating", "rated_at", *FEATURES, *also)


# Reference SQL (DuckDB) over the raw tables.
RATING_FEATURES_SQL = "WITH " + CLEAN_RATINGS_CTE + """,
r AS (SELECT user_id, movie_id, rating, rated_at,
             list_filter(string_split(CASE WHEN genres = '(no genres listed)' THEN '' ELSE coalesce(genres, '') END, '|'),
                         lambda g: g != '') AS kinds
      FROM m WHERE epoch_us(rated_at) != 0),
alike AS (SELECT a.user_id, a.movie_id, count(*) AS n, avg(b.rating) AS mean
          FROM r a JOIN r b ON a.user_id = b.user_id AND b.rated_at < a.rated_at AND list_has_any(a.kinds, b.kinds)
          GROUP BY ALL)
SELECT r.user_id, r.movie_id, rating, rated_at,
       count(*) OVER u AS n_user, avg(rating) OVER u AS mean_user,
       count(*) OVER i AS n_movie, avg(rating) OVER i AS mean_movie,
       coalesce(alike.n, 0) AS n_user_genre, alike.mean AS mean_user_genre
FROM r LEFT JOIN alike ON alike.user_id = r.user_id AND alike.movie_id = r.movie_id
WINDOW u AS (PARTITION BY r.user_id ORDER BY epoch_us(rated_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       i AS (PARTITION BY r.movie_id ORDER BY epoch_us(rated_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
