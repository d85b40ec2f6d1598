"""Benchmark decontamination by winnowing, in DataFrame functions throughout.

Of every few consecutive word k-grams only the one with the smallest hash is kept as a
fingerprint.  Two texts that share a span of at least ``window`` words therefore share a
fingerprint of it, wherever the span lies, so joining fingerprints finds every document that
can hold benchmark text.  The hits are then extended: all windows of those documents are
compared with those of the benchmark, which tells exactly which words are affected.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.tables import stored

#: Words compared as one window, and words of a fingerprint's k-gram.
WINDOW = 10
GRAM = 5
#: Every ASCII character that is neither a letter nor a digit separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words as written; an empty array for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def word_hashes(text: Column) -> Column:
    """A hash for each word, with A-Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.transform(words(text), lambda w: F.xxhash64(
        F.when(F.octet_length(w) == F.length(w), F.lower(w))
        .otherwise(F.translate(w, upper, upper.lower()))))


def _each_start(table: DataFrame, size: int) -> DataFrame:
    """A row ``i`` for each run of ``size`` elements of ``hashes``, which stay at hand.

    The runs are then hashed by generated code instead of by a function over an array.  The
    outer form keeps Spark from deriving a filter that would hash all words a second time.
    """
    starts = F.when(F.size("hashes") >= size, F.sequence(F.lit(0), F.size("hashes") - size))
    return table.select("*", F.explode_outer(starts).alias("i")).where("i is not null")


def _run(first: Column, size: int) -> Column:
    return F.xxhash64(*[F.get("hashes", first + k) for k in range(size)])


def fingerprints(table: DataFrame, *keys: str, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """``keys, mark``: the smallest k-gram hash of each window of ``hashes``.

    Neighbouring windows mostly share theirs.  Rows are not thinned out here: that would double
    the generated code, which the JVM then no longer compiles.
    """
    grams = [_run(F.col("i") + k, gram) for k in range(window - gram + 1)]
    return _each_start(table, window).select(*keys, F.least(*grams).alias("mark"))


def find_contamination(documents: DataFrame, benchmark: DataFrame,
                       key: str = "doc_id") -> DataFrame:
    """Documents that hold benchmark text, with the words and items concerned.

    ``documents`` needs ``key`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other
    columns are ignored.  The result has one row for each distinct key and text with a hit:
    ``key, text_hash, hits`` (first word and length of each hit window) ``, items`` (sorted ids
    as strings).  An item of fewer words than a window is one window of its own; such items
    are looked for by all runs of their length, since no fingerprint is certain to lie in
    them.  NULL and empty texts have no words and match nothing.
    """
    texts = documents.select(F.col(key).alias("key"), F.xxhash64("text").alias("text_hash"), "text")
    hashed = texts.select("key", "text_hash", word_hashes(F.col("text")).alias("hashes"))
    items = stored(benchmark.select(F.col("item_id").cast("string").alias("item"),
                                    word_hashes(F.col("text")).alias("hashes"))
                   .withColumn("length", F.least(F.size("hashes"), F.lit(WINDOW)))
                   .where("length > 0"), "benchmark-items")
    lengths = sorted(r[0] for r in items.select("length").distinct().collect())  # ten at most
    wanted = stored(_union(
        _each_start(items.where(F.col("length") == n), n)
        .select("item", "length", _run(F.col("i"), n).alias("hash")) for n in lengths or [WINDOW]
    ).distinct(), "benchmark-windows")

    marks = stored(fingerprints(items).distinct(), "benchmark-marks")
    probes = [fingerprints(hashed, "key", "text_hash").join(marks, "mark", "left_semi")]
    for n in lengths:
        if n < WINDOW:
            short = wanted.where(F.col("length") == n).select("hash")
            probes.append(_each_start(hashed, n).select("key", "text_hash", _run(F.col("i"), n)
                                                        .alias("hash")).join(short, "hash", "left_semi"))
    suspects = stored(_union(p.select("key", "text_hash") for p in probes).distinct(), "suspects")

    found = keep_matching(texts, suspects, "left_semi").select(
        "key", "text_hash", word_hashes(F.col("text")).alias("hashes"))
    runs = _union(_each_start(found, n).select("key", "text_hash", F.col("i").alias("start"), F.lit(
        n).alias("length"), _run(F.col("i"), n).alias("hash")) for n in lengths or [WINDOW])
    return (runs.join(wanted, ["length", "hash"])
            .groupBy(F.col("key").alias(key), "text_hash")
            .agg(F.collect_set(F.struct("start", "length")).alias("hits"),
                 F.array_sort(F.collect_set("item")).alias("items")))


def _union(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionAll, tables)


def keep_matching(texts: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join on ``key`` and ``text_hash``; NULL is a key like any other."""
    found = found.withColumnsRenamed({"key": "__key", "text_hash": "__hash"})
    joined = texts.join(found, F.col("key").eqNullSafe(F.col("__key"))
                        & (F.col("text_hash") == F.col("__hash")), how)
    return joined.drop("__key", "__hash")


def words_hit(hits: Column) -> Column:
    """How many words the hit windows cover together."""
    return F.size(F.array_distinct(F.flatten(F.transform(
        hits, lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1)))))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame,
                        key: str = "doc_id") -> DataFrame:
    """The documents without any benchmark text; columns and repeated rows stay as they are."""
    found = stored(find_contamination(documents, benchmark, key)
                   .select(F.col(key).alias("key"), "text_hash"), "contaminated")
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"),
                            F.col(key).alias("key"), F.xxhash64("text").alias("text_hash"))
    return keep_matching(rows, found, "left_anti").select("row.*")
