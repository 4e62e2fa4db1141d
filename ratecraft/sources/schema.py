"""Declared schemas of the raw tables.

Raw rating exports (the modelling export and the final holdout) share one
schema; the rating feed has its own. Times are UTC instants.
"""

from pyspark.sql import types as T

RAW_RATINGS_SCHEMA = T.StructType([
    T.StructField("x", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

# Columns of a loaded rating table, after the export's row number is dropped.
RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "title", "genres"]

FEED_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]
