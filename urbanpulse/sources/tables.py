"""Typed tables stored as Parquet, one folder per table.

Loading projects and casts to the declared schema, so every analysis sees the
same names and types whatever wrote the files; unused columns are still
pruned from the scan because projections are pushed down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from urbanpulse import schemas

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "dock_readings": schemas.DOCK_READINGS,
    "arrival_polls": schemas.ARRIVAL_POLLS,
    "accident_persons": schemas.ACCIDENT_PERSONS,
    "dock_feed_lines": schemas.FEED_LINES,
    "arrival_feed_lines": schemas.FEED_LINES,
    "accident_feed_lines": schemas.FEED_LINES,
    "probe_times": schemas.PROBE_TIMES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order, cast to their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder of Parquet tables, conformed to its schema."""
    df = spark.read.parquet(table_path(folder, name))
    schema = TABLE_SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def dock_readings(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "dock_readings")


def arrival_polls(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "arrival_polls")


def accident_persons(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "accident_persons")


def probe_times(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "probe_times")


def feed_lines(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Raw lines of one feed: ``feed`` is ``dock``, ``arrival`` or ``accident``."""
    return load_table(spark, folder, f"{feed}_feed_lines")
