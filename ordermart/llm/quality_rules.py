"""Line-first cleaning: judge lines, remove the bad ones, then judge what is left.

A line fails if it looks like navigation (cells between bars or arrows), like boilerplate, or like
noise (most words end in symbols, or are shouted).  Boilerplate is a line that many documents hold
between ever different neighbours, or one that a licence or cookie notice fills for the most part.
A document is rejected if it has few words, repeats itself, or loses too much of its text with its
failing lines; short losses leave it in place, cleaned.  Boilerplate says nothing about the text
around it, so it is removed without counting as a loss.  A text that would be left with too few
words is passed on whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm import textbytes as tb
from ordermart.llm.tables import stored

#: Characters that count as symbols.
SYMBOLS = "[#*$%&|<>]"
#: Words that stand between the cells of navigation lines.
SEPARATORS = ("|", "\u203a", "\u00bb", "\u00b7")
#: Phrases by which notices are known that no other document holds.
BOILERPLATE = ("all rights reserved", "licensed under", "public license", "terms of use",
               "terms of service", "privacy policy", "accept cookies", "accept all cookies")
#: Words on either side of such a phrase that belong to its notice.
NOTICE_REACH = 4


@dataclass(frozen=True)
class Rules:
    min_words: int = 10
    #: Percent of the words that may lie in five-word runs found twice or more.
    max_repeat_percent: int = 20
    #: Percent of a line's words that may end in a symbol or an exclamation mark.
    max_noisy_percent: int = 50
    #: Percent of a line's words that may be bare separators, as between links.
    max_bar_percent: int = 20
    #: Percent of a line's words that may belong to notices.
    max_notice_percent: int = 50
    #: A line is common if it has different neighbours in so many of 1000 documents, and in so many
    #: documents at least.
    common_per_mille: int = 1
    common_documents: int = 10
    #: Lines of fewer words, such as headings, are never taken for common ones.
    min_common_words: int = 4
    #: Percent of a document's word characters, notices aside, that its failing lines may hold.
    max_lost_percent: int = 50


METRICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
VERDICT = f"{METRICS}, base_failed boolean, lost_chars long, kept boolean"


def _lines(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, end, document and number of words of each line with a word, and the line of each word."""
    begin, end = tb.line_spans(data, offsets)
    begin, end = (x[begin < end] for x in (begin, end))
    line = np.searchsorted(begin, starts, "right") - 1
    words = np.bincount(line, minlength=len(begin))
    worded = words > 0
    begin, end = begin[worded], end[worded]
    return (begin, end, np.searchsorted(offsets, begin, "right") - 1, words[worded],
            (np.cumsum(worded) - 1)[line])


def common_lines(documents: DataFrame, rules: Rules = Rules(), text: str = "text") -> np.ndarray:
    """Hashes of the lines that many documents hold, each time between other lines.

    Copies of a document show a line between the same neighbours and count once.  In near copies
    most neighbours are the same: there the two lines before and after take many values together,
    but each of them far fewer.  Every common line fills a thousandth of the documents, so there are
    at most a thousand times as many as a document has lines on average.
    """
    around = ["before2", "before", "after", "after2"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = tb.SpanHasher()
        for batch in batches:
            for _, _, data, offsets in tb.text_blocks(batch.column(0)):
                begin, end, doc, words, _ = _lines(data, offsets, tb.word_spans(data, offsets)[0])
                line = hasher(data, begin, end).view(np.int64)
                padded, owner = np.pad(line, 2), np.pad(doc, 2, constant_values=-1)
                near = [np.where(owner[k:k + len(doc)] == doc, padded[k:k + len(doc)], 0)
                        for k in (0, 1, 3, 4)]
                long = words >= rules.min_common_words
                yield pa.RecordBatch.from_arrays([pa.array(x[long]) for x in (line, *near)],
                                                 ["line", *around])

    places = stored(documents.select(text).mapInArrow(
        cut, ", ".join(f"{c} long" for c in ["line", *around])).distinct(), "line-places")
    enough = max(rules.common_documents, documents.count() * rules.common_per_mille // 1000)
    frequent = stored(places.groupBy("line").agg(F.count(F.lit(1)).alias("places"))
                      .where(F.col("places") >= enough), "frequent-lines")
    varied = (places.join(frequent, "line").groupBy("line", "places")
              .agg(F.greatest(*[F.count_distinct(c) for c in around]).alias("varied"))
              .where("10 * varied >= 9 * places"))
    return np.array([r.line for r in varied.select("line").collect()], np.int64).view(np.uint64)


def _judge(data: np.ndarray, offsets: np.ndarray, rules: Rules, hasher: tb.SpanHasher,
           common: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, tuple]:
    """Figures of each document of a block, and which of its lines are to go."""
    n = len(offsets) - 1
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # code points so far
    starts, ends = tb.word_spans(data, offsets)
    doc = np.searchsorted(offsets, starts, "right") - 1
    per_doc = lambda of, weights=None: np.bincount(of, weights, n).astype(np.int64)
    length = chars[ends] - chars[starts]

    word = hasher(data, starts, ends)
    runs = tb.shingles(word, 5)
    whole = doc[4:] == doc[:-4] if len(doc) > 4 else np.zeros(0, bool)
    at = np.flatnonzero(whole)
    key = tb.mix(runs[at] + doc[at].astype(np.uint64))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(starts) + 4, bool)
    for found in (at[order[1:][same]], at[order[:-1][same]]):
        for k in range(5):
            twice[found + k] = True

    s, e, d, total, line = _lines(data, offsets, starts)
    hashed = hasher(data, s, e)
    _, first = np.unique(tb.mix(hashed + d.astype(np.uint64)), return_index=True)

    # Per line: what its words end in, how many are bare separators, how many belong to notices.
    last = data[ends - 1] if len(ends) else np.zeros(0, np.uint8)
    noisy = np.isin(last, np.frombuffer(b"#*$%&<>!", np.uint8))
    bars = np.isin(word, _hashes(SEPARATORS, hasher))
    noticed = _notice_words(data, starts, line, total, e)
    counts = [np.bincount(line, x, len(total)) for x in (noisy, bars, noticed, length)]
    notices = (100 * counts[2] > rules.max_notice_percent * total) | np.isin(hashed, common)
    fails = ((100 * counts[0] > rules.max_noisy_percent * total)
             | (100 * counts[1] > rules.max_bar_percent * total))

    figures = {
        "n_words": per_doc(doc), "word_chars": per_doc(doc, length),
        "n_symbols": np.diff(np.concatenate([[0], np.cumsum(np.isin(
            data, np.frombuffer(SYMBOLS[1:-1].encode(), np.uint8)))])[offsets]),
        "n_dup_lines": per_doc(d) - per_doc(d[first]),
        "n_repeat_words": per_doc(doc, twice[:len(doc)]),
    }
    figures["base_failed"] = ((figures["n_words"] < rules.min_words) | (
        100 * figures["n_repeat_words"] > rules.max_repeat_percent * figures["n_words"]))
    figures["lost_chars"] = per_doc(d, counts[3] * (fails & ~notices))
    content = figures["word_chars"] - per_doc(d, counts[3] * notices)
    figures["kept"] = ~figures["base_failed"] & (content > 0) & (
        100 * figures["lost_chars"] <= rules.max_lost_percent * content)
    gone = fails | notices
    left = figures["n_words"] - per_doc(d, total * gone)
    return figures, gone & (left >= rules.min_words)[d], (s, e, d)


def _hashes(words: tuple[str, ...], hasher: tb.SpanHasher) -> np.ndarray:
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w.encode()) for w in words])
    return hasher(data, np.append(0, ends[:-1]), ends)


def _notice_words(data: np.ndarray, starts: np.ndarray, line: np.ndarray, words: np.ndarray,
                  line_ends: np.ndarray) -> np.ndarray:
    """Which words belong to a notice; none reaches beyond its line."""
    change = np.zeros(len(starts) + 1, np.int64)
    end = np.cumsum(words)
    small = tb.LOWER[data].tobytes()
    for notice in map(str.encode, BOILERPLATE):
        found = small.find(notice)
        while found >= 0:
            word = int(np.searchsorted(starts, found, "right")) - 1
            k = line[word]
            if found + len(notice) <= line_ends[k]:  # not across two documents
                change[max(word - NOTICE_REACH, end[k] - words[k])] += 1
                change[min(word + len(notice.split()) + NOTICE_REACH, end[k])] -= 1
            found = small.find(notice, found + 1)
    return np.cumsum(change[:-1]) > 0


def judge_documents(documents: DataFrame, rules: Rules = Rules(), text: str = "text",
                    clean: bool = False) -> DataFrame:
    """``documents`` with the figures and verdict of each row (see ``VERDICT``).

    With ``clean``, ``text`` loses its failing lines.  Columns named like a figure are
    replaced.  NULL and empty texts have no words and are not kept.  Rows of equal text get equal
    verdicts, and count once where lines are compared across documents.
    """
    names = [c.split()[0] for c in VERDICT.split(", ")]
    documents = documents.drop(*names)
    schema = documents.limit(0).select("*", *[F.lit(None).cast(c.split()[1]).alias(c.split()[0])
                                              for c in VERDICT.split(", ")]).schema

    common = common_lines(documents, rules, text)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = tb.SpanHasher()
        for batch in batches:
            at = batch.schema.get_field_index(text)
            for first, end, data, offsets in tb.text_blocks(batch.column(at)):
                figures, fails, spans = _judge(data, offsets, rules, hasher, common)
                rows = batch.slice(first, end - first)
                columns = list(rows.columns)
                if clean and fails.any():
                    columns[at] = _without_lines(columns[at], data, offsets, fails, spans)
                yield pa.RecordBatch.from_arrays(
                    columns + [pa.array(figures[n]) for n in names], batch.schema.names + names)

    return documents.mapInArrow(judge, schema)


def _without_lines(column: pa.Array, data: np.ndarray, offsets: np.ndarray, fails: np.ndarray,
                   spans: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.Array:
    """The texts without their failing lines and those lines' ends."""
    texts = column.to_pylist()
    starts, ends, docs = (x[fails] for x in spans)
    for doc in np.unique(docs):
        mine, low, kept = docs == doc, int(offsets[doc]), []
        for s, e in zip(starts[mine], ends[mine]):
            kept.append(data[low:s].tobytes())
            low = min(int(e) + 1, int(offsets[doc + 1]))
        kept.append(data[low:offsets[doc + 1]].tobytes())
        texts[doc] = b"".join(kept).decode()
    return pa.array(texts, column.type)


def clean_documents(documents: DataFrame, rules: Rules = Rules(),
                    length: str | None = "n_chars") -> DataFrame:
    """The documents worth keeping, without their failing lines; columns stay the same.

    ``length`` names the column that holds the text's length, if there is one: it is kept true.
    """
    judged = judge_documents(documents.withColumn("__row", F.struct(
        *[F.col(f"`{c}`") for c in documents.columns if c != "text"])).select("__row", "text"),
        rules, clean=True).where("kept")
    rest = {c: F.col("__row")[c] for c in documents.columns if c != "text"}
    if length in rest:
        rest[length] = F.length("text").cast(documents.schema[length].dataType)
    return judged.select(*[(F.col("text") if c == "text" else rest[c]).alias(c)
                           for c in documents.columns])
