"""Stored tables: Parquet folders below a root, each wholly replaced on write.

A table is written with ``mode("overwrite")``, so a rerun -- also one after a stop part
way through -- replaces every file and a table never mixes rows of two runs.  The reported
row count is that of the stored table, read back from the Parquet row-group metadata
without touching column data.  Callers must not write a table that the same plan reads; an
overwrite deletes its input before the job has read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def replace_table(df: DataFrame, root: str, name: str,
                  partition_by: tuple[str, ...] = ()) -> int:
    """Write ``df`` as table ``name`` below ``root``, replacing it; returns its row count."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(table_location(root, name))
    return read_table(df.sparkSession, root, name).count()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_location(root, name))


def rows_report(spark: SparkSession, counts: dict[str, int],
                key: str = "table") -> DataFrame:
    """A small (name, rows) report of tables or partitions written."""
    return spark.createDataFrame(sorted(counts.items()), f"`{key}` string, rows bigint")
