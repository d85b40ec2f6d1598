"""Exporting the order fact as files partitioned by purchase month.

The write uses dynamic partition overwrite: only the month folders present in the data
being written are replaced, every other month is left untouched, so a late-arriving
month can be re-exported alone.  Rows without a purchase time go to ``unknown``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN_MONTH = "unknown"


def with_export_month(fact: DataFrame) -> DataFrame:
    label = F.coalesce(F.date_format("order_purchase_timestamp", "yyyy-MM"), F.lit(UNKNOWN_MONTH))
    return fact.withColumn("year_month", label)


def export_by_month(fact: DataFrame, folder: str, max_records_per_file: int = 5_000_000) -> None:
    """Write ``fact`` below ``folder`` as year_month=... partitions, replacing only those.

    There is no shuffle by month: a whole month in one task would not scale.  Each task
    writes its own rows of every month it holds, with a cap on rows per file.
    """
    (with_export_month(fact).write
     .option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", max_records_per_file)
     .mode("overwrite").partitionBy("year_month").parquet(folder))


def rows_per_partition(spark: SparkSession, folder: str) -> DataFrame:
    """(year_month, rows) over the exported folder; each partition is scanned on its own."""
    return (spark.read.parquet(folder).groupBy(F.col("year_month").cast("string").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("rows")))
