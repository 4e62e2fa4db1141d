"""A linear model on time, genre and past behaviour, fitted on the older ratings.

Means of few earlier ratings say little, so they are shrunk towards the overall
mean of the fit rows, which also stands in where there is no history.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.functions import global_position
from ratecraft.operators.context import genre_list

FIT_SHARE = (9, 10)          # the older nine tenths are fitted
SHRINKAGE = 5.0
GENRE_SLOTS = 256
PENALTY = 0.001


def split_by_time(rows: DataFrame, share: tuple[int, int] = FIT_SHARE) -> tuple[DataFrame, DataFrame]:
    """Rows before the time at the given share of all rows in order, and the rows from it on."""
    place = rows.count() * share[0] // share[1]
    ordered = global_position(rows.select("rated_at"), [F.col("rated_at").asc()], "place")
    cut = ordered.filter(F.col("place") == place).select(F.col("rated_at").alias("cut"))    # one row at most
    marked = rows.join(F.broadcast(cut))
    return marked.filter("rated_at < cut").drop("cut"), marked.filter("rated_at >= cut").drop("cut")


def inputs(rows: DataFrame, mu: float) -> DataFrame:
    """The model's columns, finite for every row: shrunk means, log counts, year and genres."""
    out = {"year": F.unix_seconds("rated_at") / (365.25 * 86400), "kinds": F.coalesce(genre_list(), F.array().cast("array<string>"))}
    for who in ("user", "movie", "user_genre"):
        n = F.col(f"n_{who}")
        mean = F.coalesce(f"mean_{who}", F.lit(mu))
        out[f"offset_{who}"] = n * (mean - F.lit(mu)) / (n + F.lit(SHRINKAGE))
        out[f"log_{who}"] = F.log1p(n)
    return rows.withColumns(out)


def fit(rows: DataFrame, mu: float) -> PipelineModel:
    """Fit on ``rating_features`` rows with ``genres``."""
    names = [f"{kind}_{who}" for who in ("user", "movie", "user_genre") for kind in ("offset", "log")]
    return Pipeline(stages=[
        HashingTF(numFeatures=GENRE_SLOTS, binary=True, inputCol="kinds", outputCol="genre_slots"),
        VectorAssembler(inputCols=[*names, "year", "genre_slots"], outputCol="features"),
        LinearRegression(labelCol="rating", regParam=PENALTY, solver="normal"),
    ]).fit(inputs(rows, mu))


def predict(model: PipelineModel, rows: DataFrame, mu: float) -> DataFrame:
    return model.transform(inputs(rows, mu)).select("user_id", "movie_id", "rating", "prediction")
