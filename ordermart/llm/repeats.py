"""Removal of long strings that repeat anywhere in a corpus, by distributed suffix sorting.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts somewhere else.  Sorting
all suffixes of a corpus brings equal strings together, but few suffixes can matter, and those
that can are dealt over tasks so that equal strings always meet:

1. Every string of ``LENGTH`` bytes contains an anchor, the place with the smallest hash of the
   bytes that follow.  Equal strings have equal anchors in the same place.  Neighbouring
   strings share an anchor and form a stretch.
2. A stretch that occurs twice as a whole is repeated.  One whose anchor occurs nowhere else is not.
3. What remains are stretches that differ from others with the same anchor.  One of each kind is
   sent to the task of its anchor, where their suffixes are sorted by the difference-cover
   method and neighbours in that order are compared.
4. An anchor that very many different stretches share, as a common line between other words does,
   is too much for one task.  Equal strings have it in the same place, so such stretches are cut
   by that place, and dealt by all bytes around the anchor that strings with it there must share.
   The pieces are treated like stretches, and are cut again where still too many meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm import textbytes as tb
from ordermart.llm.suffixes import suffix_ranks
from ordermart.llm.tables import stored

LENGTH = 200
#: Bytes hashed at a possible anchor.
ANCHOR = 32
#: Bytes looked at together, few enough for a core's cache.  A document is only cut if it is longer,
#: and then always in the same places, so that every pass finds the same stretches.  Positions must
#: fit into 20 bits.
STARTS = 1 << 16
#: Stretches whose suffixes one task sorts together, about.
SORTED_STRETCHES = 1000
#: Neighbouring places of an anchor taken together when its stretches are cut, ever fewer.  With
#: one place, all that strings share is the whole string, and nothing is left to sort.
PLACES = (64, 16, 4, 1)


def _stretches(data: np.ndarray, offsets: np.ndarray, hasher: tb.SpanHasher) -> tuple:
    """Stretches of a block: document, number in it, first and last start, hashes of the anchor and
    the whole, and the anchor's distance from the first start."""
    found = []
    doc_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    for low in range(0, max(len(data) - LENGTH + 1, 0), STARTS):
        part = data[low:low + STARTS + LENGTH - 1]
        grams = hasher.runs(part, ANCHOR)
        least = (grams & ~np.uint64((1 << 20) - 1)) | np.arange(len(grams), dtype=np.uint64)
        width, wanted = 1, LENGTH - ANCHOR + 1
        while width * 2 <= wanted:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[:len(least) - (wanted - width)], least[wanted - width:])
        anchor = (least & np.uint64((1 << 20) - 1)).astype(np.int64)
        starts = np.arange(len(anchor)) + low
        inside = doc_of[starts] == doc_of[starts + LENGTH - 1]
        new = np.ones(len(starts), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (doc_of[starts[1:]] != doc_of[starts[:-1]]) | ~inside[:-1]
        first = np.flatnonzero(new & inside)
        stop = np.flatnonzero(np.append(new[1:], True) | np.append(~inside[1:], True))
        last = stop[np.searchsorted(stop, first)]
        found.append((doc_of[starts[first]], starts[first], starts[last], grams[anchor[first]],
                      anchor[first] + low - starts[first]))
    if not found:
        return tuple(np.zeros(0, np.int64) for _ in range(7))
    doc, first, last, gram, shift = map(np.concatenate, zip(*found))
    whole = tb.mix(hasher(data, first, last + LENGTH) + shift.astype(np.uint64))
    number = np.arange(len(doc)) - np.searchsorted(doc, doc)
    return (doc, number, first - offsets[doc], last - offsets[doc], gram.view(np.int64),
            whole.view(np.int64), shift)


def _all_stretches(texts: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = tb.SpanHasher()
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for first, _, data, offsets in tb.text_blocks(batch.column(1), STARTS):
                doc, number, _, _, anchor, whole, _ = _stretches(data, offsets, hasher)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (rows[doc + first], number, anchor, whole)],
                    ["row", "number", "anchor", "whole"])

    return texts.mapInArrow(cut, "row long, number long, anchor long, whole long")


def _cut_by_place(stretches: DataFrame, places: int) -> DataFrame:
    """``row, first, shift, bytes`` -> the same for each piece, with ``anchor, whole``.

    ``shift`` is the anchor's place in the first string, and one less in each string after it.
    ``anchor`` becomes a hash of all bytes that the strings of a piece have in common.
    """
    least = F.col("shift") - F.length("bytes") + LENGTH
    cut = stretches.select("*", least.alias("least"), F.explode(F.sequence(
        F.floor(least / places), F.floor(F.col("shift") / places))).alias("block"))
    low, high = F.col("block") * places, F.col("block") * places + places - 1
    top = F.least("shift", high)
    common = F.substring("bytes", (F.col("shift") - low + 1).cast("int"),
                         (LENGTH + low - F.least(high, F.lit(LENGTH - ANCHOR))).cast("int"))
    piece = F.substring("bytes", (F.col("shift") - top + 1).cast("int"),
                        (LENGTH + top - F.greatest("least", low)).cast("int"))
    return (cut.select("row", (F.col("first") + F.col("shift") - top).alias("first"),
                       top.alias("shift"), piece.alias("bytes"),
                       F.xxhash64("block", common).alias("anchor"))
            .withColumn("whole", F.xxhash64("shift", "bytes")))


def _split_crowded(stretches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pieces of which few enough share an anchor, and ``row, starts`` of strings found repeated."""
    few, found = [], []
    place = F.struct("row", "first")
    for places in PLACES:
        cut = stored(_cut_by_place(stretches, places), "pieces")
        kinds = stored(cut.groupBy("anchor", "whole").agg(F.count(F.lit(1)).alias("n"),
                                                          F.min(place).alias("one")), "piece-kinds")
        sizes = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"))
        kinds = stored(kinds.join(sizes, "anchor").where("n > 1 or kinds > 1"), "shared-pieces")
        cut = stored(cut.join(kinds, ["anchor", "whole"]), "open-pieces")
        found.append(cut.where("n > 1").select("row", F.sequence(
            "first", F.col("first") + F.length("bytes") - LENGTH).alias("starts")))
        cut = cut.where((F.col("kinds") > 1) & (place == F.col("one")))
        crowded = F.col("kinds") > SORTED_STRETCHES
        few.append(cut.where(~crowded).select("anchor", "row", "first", "bytes"))
        stretches = cut.where(crowded).select("row", "first", "shift", "bytes")
        if stretches.isEmpty():
            break
    return reduce(DataFrame.unionAll, few), reduce(DataFrame.unionAll, found)


def _sort_group(table: pa.Table) -> pa.Table:
    """Which strings of the stretches of one task occur in two of them."""
    texts = [np.frombuffer(x, np.uint8) for x in table["bytes"].to_pylist()]
    sizes = np.array([len(t) for t in texts])
    end = np.cumsum(sizes + 1)
    text = np.zeros(end[-1], np.int64)
    begin = end - sizes - 1
    data = np.zeros(end[-1], np.uint8)
    for b, t in zip(begin, texts):
        data[b:b + len(t)] = t
    text[:] = data.astype(np.int64) + 1 + len(texts)
    text[end - 1] = np.arange(1, len(texts) + 1)  # every stretch ends in a number of its own
    owner = np.repeat(np.arange(len(texts)), sizes + 1)
    order = np.argsort(suffix_ranks(text))
    order = order[order + LENGTH < end[owner[order]]]  # suffixes that begin with a whole string
    views = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
    again = np.zeros(len(order) + 1, bool)
    for low in range(1, len(order), 50_000):
        high = min(low + 50_000, len(order))
        again[low:high] = (views[order[low - 1:high - 1]] == views[order[low:high]]).all(1)
    hit = np.sort(order[again[:-1] | again[1:]])
    who = owner[hit]
    first = table["first"].to_numpy()
    return pa.table({"row": pa.array(table["row"].to_numpy()[who]),
                     "start": pa.array(hit - begin[who] + first[who])})


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_bytes, removed, kept`` for every row of ``documents``.

    ``removed`` lists the longest removed runs as (start, end) in UTF-8 bytes; ``kept`` holds the
    remaining bytes, which may begin inside a character.  Strings are compared on the input,
    within a document as well as across; none reaches across two documents.  NULL counts as
    empty.  Repeated rows repeat each other's text and lose all of it from 200 bytes on.
    """
    texts = documents.select(F.xxhash64(key, text).alias("row"), F.col(text).alias("text"))
    cut = stored(_all_stretches(texts), "stretches")
    place = F.struct("row", "number")
    kinds = cut.groupBy("anchor", "whole").agg(F.count(F.lit(1)).alias("n"),
                                               F.min(place).alias("first"))
    kinds = stored(kinds, "stretch-kinds")
    mixed = kinds.groupBy("anchor").agg((F.count(F.lit(1)) > 1).alias("mixed"),
                                        (F.count(F.lit(1)) > SORTED_STRETCHES).alias("crowded"))
    kinds = (kinds.join(mixed, "anchor").where("n > 1 or mixed")
             .select("anchor", "whole", (F.col("n") > 1).alias("settled"), "mixed", "crowded", "first"))
    marks = stored(cut.join(kinds, ["anchor", "whole"])
                   .select("row", "number", "settled", "crowded",
                           (F.col("mixed") & (place == F.col("first"))).alias("open"))
                   .where("settled or open"), "stretch-marks")
    n_sorted = marks.where("open and not crowded").count()

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = tb.SpanHasher()
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for low, _, data, offsets in tb.text_blocks(batch.column(1), STARTS):
                doc, number, first, last, anchor, _, shift = _stretches(data, offsets, hasher)
                begin = np.searchsorted(doc, np.arange(len(offsets)))
                few, crowded = (np.concatenate([np.asarray(wanted[low + d].as_py(), np.int64) + begin[d]
                                                for d in range(len(offsets) - 1)])
                                for wanted in batch.columns[2:])
                chosen = np.concatenate([few, crowded])
                out = [data[offsets[doc[i]] + first[i]:offsets[doc[i]] + last[i] + LENGTH].tobytes()
                       for i in chosen]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(chosen)) >= len(few)), pa.array(anchor[chosen]),
                     pa.array(rows[doc[chosen] + low]), pa.array(first[chosen]),
                     pa.array(shift[chosen]), pa.array(out, pa.binary())],
                    ["crowded", "anchor", "row", "first", "shift", "bytes"])

    asked = marks.where("open").groupBy("row").agg(
        F.collect_set(F.when(~F.col("crowded"), F.col("number"))).alias("few"),
        F.collect_set(F.when(F.col("crowded"), F.col("number"))).alias("crowded"))
    sent = (texts.join(asked, "row").select("row", "text", "few", "crowded").mapInArrow(
        send, "crowded boolean, anchor long, row long, first long, shift long, bytes binary"))
    found = None
    if not marks.where("open and crowded").isEmpty():
        sent = stored(sent, "sent-stretches")
        pieces, found = _split_crowded(sent.where("crowded").select("row", "first", "shift", "bytes"))
        n_sorted += pieces.count()
        sent = sent.where("not crowded").select(pieces.columns).unionAll(pieces)
    part = F.pmod("anchor", F.lit(n_sorted // SORTED_STRETCHES + 1)).alias("part")
    starts = (sent.select(part, "row", "first", "bytes").groupBy("part")
              .applyInArrow(_sort_group, "row long, start long")
              .groupBy("row").agg(F.collect_set("start").alias("starts")))
    if found is not None:
        starts = (starts.unionAll(found).groupBy("row")
                  .agg(F.flatten(F.collect_list("starts")).alias("starts")))
    starts = stored(starts, "starts")
    settled = marks.where("settled").groupBy("row").agg(F.collect_set("number").alias("settled"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = tb.SpanHasher()
        runs = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for low, high, data, offsets in tb.text_blocks(batch.column(1), STARTS):
                doc, _, first, last, *_ = _stretches(data, offsets, hasher)
                begin = np.searchsorted(doc, np.arange(len(offsets)))
                removed, kept = [], []
                for d in range(high - low):
                    own = data[offsets[d]:offsets[d + 1]]
                    change = np.zeros(len(own) + 1, np.int64)
                    whole = np.asarray(batch.column(2)[low + d].as_py() or [], np.int64) + begin[d]
                    single = np.asarray(batch.column(3)[low + d].as_py() or [], np.int64)
                    if len(whole) or len(single):
                        np.add.at(change, np.concatenate([first[whole], single]), 1)
                        np.add.at(change, np.concatenate([last[whole], single]) + LENGTH, -1)
                    gone = np.cumsum(change[:-1]) > 0
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
                    removed.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
                    kept.append(own[~gone].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(np.diff(offsets)),
                     pa.array(removed, runs), pa.array(kept, pa.binary())],
                    [key, "n_bytes", "removed", "kept"])

    marked = (documents.select(F.col(key), F.col(text).alias("text"), F.xxhash64(key, text).alias("row"))
              .join(settled, "row", "left").join(starts, "row", "left")
              .select(key, "text", "settled", "starts"))
    return marked.mapInArrow(remove, f"`{key}` {dict(documents.dtypes)[key]}, n_bytes long, "
                             "removed array<struct<start:long,end:long>>, kept binary")
