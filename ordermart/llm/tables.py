"""Tables written between the steps of a job, and the small checks that go with them."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ordermart.session import new_work_folder

#: Folders written inside a running ``stored_alone``.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def stored(df: DataFrame, purpose: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """``df`` written to the cluster's shared work folder and read back.

    This cuts the lineage: a lost executor costs no earlier step.  It also gives Spark the
    table's real size, so that a join broadcasts it only if it is small enough.
    """
    path = new_work_folder(df.sparkSession, purpose)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if (folders := _written.get()) is not None:
        folders.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_alone(step: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """The stored result of ``step``; tables that it stored on the way are deleted afterwards."""
    folders: list[str] = []
    outer = _written.set(folders)
    try:
        df = step()
    finally:
        _written.reset(outer)
    result = stored(df, purpose)
    context = df.sparkSession.sparkContext
    for folder in folders:
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
    return result


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
