"""ratecraft: rating analytics and rating prediction on Spark DataFrames.

The package cleans raw rating exports, splits them reproducibly, profiles
them, fits additive movie and user bias models with tuned penalties, fits a
latent factor model by alternating least squares, compares the models by RMSE, merges
a rating event feed into the current ratings (in batch and as a stream) and
answers approximate questions cheaply.

Layout:

- ``sources``: declared schemas and readers for the raw tables.
- ``functions``: reusable column expressions (validity, hashing, rounding).
- ``operators``: DataFrame-to-DataFrame building blocks.
- ``plans``: whole jobs that chain operators and write tables, and one
  function per named query taking ``(spark, data_dir)``.
- ``streaming``: Structured Streaming jobs over the rating feed.
"""

__all__ = ["session"]
