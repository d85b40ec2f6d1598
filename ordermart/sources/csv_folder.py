"""Loading a folder of CSV feeds into one stored raw table per file.

Only files directly in the folder whose name ends in ``.csv`` (case-sensitive) are
loaded; each becomes a table named by its lower-cased file stem.  The driver only lists
the folder; executors parse and write the files.  Known feeds are read by header as text
and cast by name to their declared schema, so zip prefixes keep leading zeros and column
order in the file does not matter; any other CSV keeps Spark's type inference.

Feeds that carry free text (and unknown files, to be safe) may have quoted line breaks.  Spark's
reader gives such a file to a single task, so their records are found first, by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.schemas import SOURCE_SCHEMAS
from ordermart.sources.csv_records import csv_records
from ordermart.sources.store import replace_table, rows_report

FREE_TEXT_FEEDS = frozenset({"order_reviews"})

# Text that stands for a missing value in the feeds, besides an empty field.
MISSING_TOKENS = ("", "NA", "NaN", "null", "NULL")


def list_csv_files(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """(table name, path) for each '*.csv' file directly in ``folder``, sorted by name."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isFile() and name.endswith(".csv"):
            found.append((name[: -len(".csv")].lower(), status.getPath().toString()))
    return sorted(found)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One CSV file with a header line; known feeds are cast to their declared schema."""
    schema = SOURCE_SCHEMAS.get(name)
    free_text = schema is None or name in FREE_TEXT_FEEDS
    reader = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
              .option("multiLine", free_text))
    source = csv_records(spark, path) if free_text else path
    if schema is None:
        return reader.option("inferSchema", True).csv(source)
    raw = reader.csv(source)  # every column as text
    cols = []
    for field in schema.fields:
        text = F.col(field.name)
        if field.dataType.simpleString() != "string":
            text = F.when(~F.trim(text).isin(*MISSING_TOKENS), F.trim(text))
        cols.append(text.cast(field.dataType).alias(field.name))
    return raw.select(cols)


def load_csv_folder(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Load every CSV file of ``folder`` into a wholly replaced table below ``target``.

    Returns (table, rows): the rows written per table, counted on the write itself.
    """
    counts = {}
    for name, path in list_csv_files(spark, folder):
        counts[name] = replace_table(read_csv_table(spark, path, name), target, name)
    return rows_report(spark, counts)
