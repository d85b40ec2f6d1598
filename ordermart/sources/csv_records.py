"""Whole records of a CSV file whose quoted text may hold line breaks, read by many tasks.

Whether a line break ends a record depends on all quotes before it.  So a first pass finds for each
block of the file how it ends if it begins outside quotes, and if it begins inside.  Following these
from block to block tells how each one begins, and then every task joins the lines of its own
records.  Only records that cross a block's border are put together afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_TEXT = r'(?:[^"]++|"")*+'
#: A line that begins outside quotes and ends inside.  A quote opens only where a field begins.
OPENS = re.compile(rf'(?:(?:"{_TEXT}"[^,]*+|(?!")[^,]*+),)*+"{_TEXT}')
#: A line that begins inside quotes and ends inside.
STAYS = re.compile(rf'{_TEXT}(?:"[^,]*+,{OPENS.pattern})?')


def _inside(text: str, inside: bool) -> bool:
    """Whether ``text`` ends inside quotes, if it begins ``inside`` them or not."""
    return inside if '"' not in text else (STAYS if inside else OPENS).fullmatch(text) is not None


def _block_ends(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    ends: dict[int, tuple[bool, bool]] = {}
    for lines in batches:
        for block, text in zip(lines["block"], lines["value"]):
            ends[block] = tuple(_inside(text, state) for state in ends.get(block, (False, True)))
    yield pd.DataFrame([(block, *states) for block, states in ends.items()],
                       columns=["block", "from_outside", "from_inside"])


def _joined(begins: dict[int, bool]) -> Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Lines -> records; ``begun`` and ``unfinished`` mark parts of records that cross a border."""
    def join(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, at, begun, inside = [], None, False, False
        for lines in batches:
            out = []
            for block, text in zip(lines["block"], lines["value"]):
                if block != at:
                    if held:
                        out.append((at, begun, True, "\n".join(held)))
                    held, at, begun, inside = [], block, begins[block], begins[block]
                held.append(text)
                inside = _inside(text, inside)
                if not inside:
                    out.append((at, begun, False, "\n".join(held)))
                    held, begun = [], False
            yield pd.DataFrame(out, columns=["block", "begun", "unfinished", "record"])
        if held:
            yield pd.DataFrame([(at, begun, True, "\n".join(held))],
                               columns=["block", "begun", "unfinished", "record"])
    return join


def csv_records(spark: SparkSession, path: str) -> RDD[str]:
    """The records of the file ``path``, header first, for ``spark.read.csv``."""
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select("value", F.col("_metadata.file_block_start").alias("block")))
    begins, inside = {}, False
    ends = lines.mapInPandas(_block_ends, "block long, from_outside boolean, from_inside boolean")
    for block, from_outside, from_inside in sorted(ends.collect()):  # one row per block of the file
        begins[block] = inside
        inside = from_inside if inside else from_outside
    parts = lines.mapInPandas(_joined(begins), "block long, begun boolean, unfinished boolean, record string")
    crossing = F.col("begun") | F.col("unfinished")
    return parts.where(~crossing).select("record").unionByName(_put_together(parts.where(crossing))).rdd.map(
        lambda row: row[0])


def _put_together(parts: DataFrame) -> DataFrame:
    """Records from their parts, of which each block of the file has two at most."""
    in_order = Window.orderBy("block", F.desc("begun"))
    number = F.count_if(~F.col("begun")).over(in_order)
    pieces = F.array_sort(F.collect_list(F.struct("block", "record")))
    return (parts.withColumn("number", number).groupBy("number")
            .agg(F.array_join(F.transform(pieces, lambda p: p["record"]), "\n").alias("record"))
            .select("record"))
