"""Read the raw input tables with their declared schemas.

Reading with a declared schema (instead of inferring one) makes the column
types part of the interface: a file whose columns cannot be read as the
declared types fails the read instead of yielding NULLs.  Filters and column
selections written after these readers reach the Parquet scan, so a query
that needs six columns of observations reads six columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from newsmetrics import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, base_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Read a table as ``schema``; a declared column that the files lack is an error, not NULLs."""
    path = table_path(base_dir, name)
    present = {c.lower() for c in spark.read.parquet(path).columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)


def read_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered observation row: repeats and restatements included."""
    return _read(spark, base_dir, "observations", schemas.OBSERVATIONS)


def read_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The location index, one row per location key."""
    return _read(spark, base_dir, "locations", schemas.LOCATIONS)


def read_archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged responses of the monthly archive service, one row per request."""
    return _read(spark, base_dir, "archive_pages", schemas.ARCHIVE_PAGES)


def read_archive_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files of the archive's monthly layout, one row per file with its whole text."""
    return _read(spark, base_dir, "archive_files", schemas.ARCHIVE_FILES)


def scan_observations(observations: DataFrame) -> DataFrame:
    """The six columns the metrics build uses, unchanged, from every row."""
    return observations.select(*schemas.METRIC_INPUT_COLUMNS)
