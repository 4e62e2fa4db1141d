"""The movie dimension that rating exports lack: one title and genre text per movie."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.functions import round9


def movie_catalogue(*exports: DataFrame) -> DataFrame:
    """``(movie_id, title, release_year, genres, n_rows)`` over all raw rows.

    The most frequent title wins after outer blanks are removed; ties go to the
    last in code-point order, so mixed case beats upper case. Genre ties go
    to the first. Spellings are counted first, so a movie with very many
    rows brings only its few distinct spellings to one task.
    """
    rows = None
    for export in exports:
        part = export.select("movie_id", F.nullif(F.trim("title"), F.lit("")).alias("title"), "genres")
        rows = part if rows is None else rows.unionByName(part)
    values = F.inline(F.array(F.struct(F.lit(True).alias("is_title"), F.col("title").alias("value"), "n"),
                              F.struct(F.lit(False).alias("is_title"), F.col("genres").alias("value"), "n")))
    spellings = (rows.groupBy("movie_id", "title", "genres").agg(F.count("*").alias("n"))
                 .select("movie_id", values).groupBy("movie_id", "is_title", "value").agg(F.sum("n").alias("n")))
    known = F.col("value").isNotNull()
    return (spellings.groupBy("movie_id").agg(
        F.max(F.when(known & F.col("is_title"), F.struct("n", "value")))["value"].alias("title"),
        F.min(F.when(known & ~F.col("is_title"), F.struct((-F.col("n")).alias("n"), "value")))["value"].alias("genres"),
        F.sum(F.when(F.col("is_title"), F.col("n"))).alias("n_rows"))
        .select("movie_id", "title",
                F.nullif(F.regexp_extract("title", r"\(([0-9]{4})\)\z", 1), F.lit("")).cast("int").alias("release_year"),
                "genres", "n_rows"))


def effect_outliers(movie_effects: DataFrame, user_effects: DataFrame, catalogue: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` movies with the largest and users with the smallest effect, each once."""
    def ranked(df, side, key, effect, order):
        top = df.orderBy(order, key).limit(k)
        return top.select(F.lit(side).alias("side"),
                          F.row_number().over(Window.partitionBy(F.lit(side)).orderBy(order, key)).alias("rank"),
                          F.col(key).alias("id"), F.col(effect).alias("effect"), "n")
    movies = ranked(movie_effects, "movie", "movie_id", "b_i", round9("b_i").desc())
    titles = catalogue.select(F.col("movie_id").alias("id"), "title")
    users = ranked(user_effects, "user", "user_id", "b_u", round9("b_u").asc())
    return (movies.join(titles, "id", "left")
            .unionByName(users.withColumn("title", F.lit(None).cast("string")))
            .select("side", "rank", "id", "title", "effect", "n"))


# Reference SQL (DuckDB) over the raw tables.
CATALOGUE_CTE = """
r AS (SELECT movie_id, nullif(trim(title, ' '), '') AS title, genres FROM modelling_ratings
      UNION ALL SELECT movie_id, nullif(trim(title, ' '), ''), genres FROM holdout_ratings),
tt AS (SELECT movie_id, title FROM r WHERE title IS NOT NULL GROUP BY 1, 2
       QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY count(*) DESC, title DESC) = 1),
gg AS (SELECT movie_id, genres FROM r WHERE genres IS NOT NULL GROUP BY 1, 2
       QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY count(*) DESC, genres) = 1),
catalogue AS (
  SELECT movie_id, title,
         CAST(nullif(regexp_extract(title, '\\(([0-9]{4})\\)$', 1), '') AS INTEGER) AS release_year, genres, n_rows
  FROM (SELECT movie_id, count(*) AS n_rows FROM r GROUP BY 1)
       LEFT JOIN tt USING (movie_id) LEFT JOIN gg USING (movie_id))"""
MOVIE_CATALOGUE_SQL = "WITH " + CATALOGUE_CTE + "\nSELECT * FROM catalogue"
EFFECT_OUTLIERS_BODY = """
SELECT 'movie' AS side, CAST(k AS INTEGER) AS rank, movie_id AS id, title, b_i AS effect, n
FROM (SELECT *, row_number() OVER (ORDER BY round(b_i, 9) DESC, movie_id) AS k FROM ie)
     LEFT JOIN catalogue USING (movie_id) WHERE k <= 10
UNION ALL
SELECT 'user', CAST(k AS INTEGER), user_id, NULL, b_u, n
FROM (SELECT *, row_number() OVER (ORDER BY round(b_u, 9), user_id) AS k FROM ue) WHERE k <= 10"""
