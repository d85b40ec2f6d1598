"""Loading CSV feeds although some records are damaged.

A record that doesn't fit its table's columns and types is set aside whole, with the reason, and all
others load as usual.  Fields are read as text and cast one by one, so one bad value never blanks out
its neighbours.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.schemas import SOURCE_SCHEMAS
from ordermart.sources.csv_folder import (FREE_TEXT_FEEDS, MISSING_TOKENS, list_csv_files,
                                          read_csv_table)
from ordermart.sources.csv_records import csv_records
from ordermart.sources.store import read_table, replace_table

REJECTS = "rejected_records"
REJECT_SCHEMA = ("`table` string, file string, reason string, column_name string, value string, "
                 "fields map<string,string>, record string")
#: Surplus fields that are shown on their own; the whole record is kept in any case.
SURPLUS = 16


def _checked(spark: SparkSession, path: str, name: str) -> tuple[DataFrame, list[str]]:
    """The file's fields as text, with ``_record``: the whole record if it has other than all fields."""
    options = {"header": True, "quote": '"', "escape": '"', "multiLine": name in FREE_TEXT_FEEDS}
    columns = spark.read.options(**options).csv(path).columns
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*columns, "_record"]])
    rows = (spark.read.options(**options, columnPruning=False, columnNameOfCorruptRecord="_record")
            .schema(schema).csv(csv_records(spark, path) if name in FREE_TEXT_FEEDS else path))
    return rows, columns


def _problem(name: str, columns: list[str]) -> Column:
    """(reason, column_name, value) of a record's first fault, or NULL."""
    fault = lambda reason, column, value: F.struct(
        F.lit(reason).alias("reason"), F.lit(column).cast("string").alias("column_name"),
        value.alias("value"))
    names = [f"c{i}" for i in range(len(columns))] + [f"s{i}" for i in range(SURPLUS)]
    parsed = F.from_csv("_record", ", ".join(f"{n} string" for n in names), {"quote": '"', "escape": '"'})
    surplus = F.concat_ws(",", *[parsed[f"s{i}"] for i in range(SURPLUS)])
    count = F.when(F.col("_record").isNotNull(), F.when(surplus != "", fault("surplus_field", None, surplus))
                   .otherwise(fault("missing_field", None, F.lit(None).cast("string"))))
    faults = [count]
    for field in SOURCE_SCHEMAS[name].fields:
        if not isinstance(field.dataType, T.StringType):
            text = F.trim(field.name)
            bad = ~text.isin(*MISSING_TOKENS) & text.try_cast(field.dataType).isNull()
            kind = "bad_timestamp" if "timestamp" in field.dataType.simpleString() else "bad_number"
            faults.append(F.when(bad, fault(kind, field.name, F.col(field.name))))
    return F.coalesce(*faults)


def load_with_rejects(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Load every CSV file of ``folder`` into a table below ``target``; report rows per table.

    Returns (table, loaded, rejected).  Rejected records of all files go to the table
    ``rejected_records`` with their file, reason, the column and text that don't fit, and all fields.
    Reasons: bad_timestamp, bad_number, surplus_field, missing_field.  A rerun replaces all tables.
    Files of unknown feeds load with inferred types and reject nothing.
    """
    loaded, rejects = {}, []
    for name, path in list_csv_files(spark, folder):
        if name not in SOURCE_SCHEMAS:
            loaded[name] = replace_table(read_csv_table(spark, path, name), target, name)
            continue
        rows, columns = _checked(spark, path, name)
        rows = rows.withColumn("_problem", _problem(name, columns))
        good = rows.where(F.col("_problem").isNull()).select([
            (F.col(f.name) if isinstance(f.dataType, T.StringType) else
             F.when(~F.trim(f.name).isin(*MISSING_TOKENS), F.trim(f.name)).cast(f.dataType)).alias(f.name)
            for f in SOURCE_SCHEMAS[name].fields])
        loaded[name] = replace_table(good, target, name)
        fields = F.create_map(*[x for c in columns for x in (F.lit(c), F.col(c))])
        rejects.append(rows.where(F.col("_problem").isNotNull()).select(
            F.lit(name).alias("table"), F.lit(path).alias("file"), "_problem.*", fields.alias("fields"),
            F.col("_record").alias("record")))
    empty = spark.createDataFrame([], REJECT_SCHEMA)
    replace_table(reduce(DataFrame.unionByName, rejects, empty), target, REJECTS)
    rejected = {r["table"]: r["count"] for r in
                read_table(spark, target, REJECTS).groupBy("table").count().collect()}  # by table
    return spark.createDataFrame([(t, n, rejected.get(t, 0)) for t, n in sorted(loaded.items())],
                                 "`table` string, loaded bigint, rejected bigint")
