"""Reading the raw feeds of a folder (one Parquet dataset per table)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.schemas import SOURCE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table, projected and cast to its declared schema.

    The projection is by name, so extra columns in the files are ignored and Catalyst
    still prunes every column a later step does not use down to the Parquet scan.
    """
    df = spark.read.parquet(table_path(folder, name))
    schema = SOURCE_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_sources(spark: SparkSession, folder: str,
                 names: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Several raw tables by name; all nine known feeds by default."""
    return {n: read_source(spark, folder, n) for n in (names or SOURCE_SCHEMAS)}
