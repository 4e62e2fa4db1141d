"""Readers that enforce the declared schemas.

A Parquet scan with a user schema silently fills a missing column with
nulls, so the schemas in the footers of all files are checked against the
declared one first: every declared column must be present with the declared
type. Extra columns are ignored and pruned from the scan. Times must be stored
as instants; local times without a zone are refused.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ratecraft.sources.schema import FEED_SCHEMA, RATING_COLUMNS, RAW_RATINGS_SCHEMA


FOOTERS_AT_ONCE = 1000


class SchemaMismatch(ValueError):
    """A source lacks a declared column or stores one with another type."""


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as Parquet under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(stored: T.StructType, declared: T.StructType, source: str) -> None:
    by_name = {f.name.lower(): f for f in stored.fields}
    problems = []
    for field in declared.fields:
        found = by_name.get(field.name.lower())
        if found is None:
            problems.append(f"missing column {field.name}")
        elif field.dataType != found.dataType:
            problems.append(
                f"column {field.name} is {found.dataType.simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{source}: " + "; ".join(problems))


def _data_files(spark: SparkSession, path: str):
    """Status of every data file at or under ``path``, as Spark's readers choose them."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    found = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(root, True)
    while found.hasNext():
        status = found.next()
        below = status.getPath().toUri().getPath()[len(root.toUri().getPath()):]
        if not any(part.startswith(("_", ".")) for part in below.split("/")):
            yield status


def files_stamp(spark: SparkSession, path: str) -> str:
    """A text that changes whenever data files under ``path`` come, go or change."""
    try:
        files = sorted((f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in _data_files(spark, path))
    except Py4JJavaError as e:
        if "FileNotFoundException" in str(e.java_exception):
            return ""
        raise
    return hashlib.sha256(repr(files).encode()).hexdigest()


def check_parquet_files(spark: SparkSession, paths: Sequence[str], declared: T.StructType) -> None:
    """Refuse ``paths`` if any Parquet file there departs from the declared schema.

    Footers are read in parallel, ``FOOTERS_AT_ONCE`` at a time, and each
    different schema found in them is compared once.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    files = (status for path in paths for status in _data_files(spark, path))
    checked = set()
    while some := list(itertools.islice(files, FOOTERS_AT_ONCE)):
        batch = jvm.java.util.ArrayList()
        for status in some:
            batch.add(status)
        for footer in jvm.org.apache.parquet.hadoop.ParquetFileReader.readAllFootersInParallel(conf, batch, True):
            stored = footer.getParquetMetadata().getFileMetaData().getSchema().toString()
            if stored not in checked:
                file = footer.getFile().toString()
                check_schema(spark.read.parquet(file).schema, declared, file)
                checked.add(stored)


def read_declared(spark: SparkSession, path: str, declared: T.StructType,
                  fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with ``declared`` after checking the stored schema.

    Parquet carries its schema, so every file's is compared before any row is read.
    CSV has none: the header must name every declared column, and values are
    parsed with the declared types (a value that does not parse fails the
    read, ``mode=FAILFAST``).
    """
    if fmt == "parquet":
        check_parquet_files(spark, [path], declared)
        return spark.read.schema(declared).parquet(path)
    if fmt == "csv":
        header = spark.read.option("header", True).csv(path).columns
        present = {c.lower() for c in header}
        missing = [f.name for f in declared.fields if f.name.lower() not in present]
        if missing:
            raise SchemaMismatch(f"{path}: missing columns {', '.join(missing)}")
        raw = (spark.read.option("header", True).option("mode", "FAILFAST")
               .option("enforceSchema", False).csv(path))
        return raw.select([raw[f.name].cast(f.dataType).alias(f.name)
                           for f in declared.fields])
    raise ValueError(f"unsupported format {fmt}")


def read_raw_ratings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A raw rating export with all seven declared columns, row number included."""
    return read_declared(spark, path, RAW_RATINGS_SCHEMA, fmt)


def load_ratings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw export as delivered, with the stray row number ``x`` dropped.

    Every row stays, repeats and invalid ratings included, and every value is
    as stored.
    """
    return read_raw_ratings(spark, path, fmt).select(*RATING_COLUMNS)


def read_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The rating event feed with its declared schema."""
    return read_declared(spark, path, FEED_SCHEMA, fmt)
