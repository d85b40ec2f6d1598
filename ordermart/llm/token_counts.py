"""Token counts for the sections of documents, from one encoding of each whole document.

Encoding sections on their own would give other tokens at their edges.  Here a document is
encoded once, every token is mapped back to the characters it covers, and these spans are
joined with the spans of the sections.  A token that crosses a boundary goes to one section by
an explicit rule, so the counts of all sections add up to that of the document.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the vocabulary's makers split text before merging bytes.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Texts are encoded in pieces of about this many characters, cut before a space.
PIECE = 50_000
RULES = ("first", "last", "most")
SECTIONS = "section long, start long, end long, n_tokens long"


def _assign(begin: np.ndarray, end: np.ndarray, starts: np.ndarray, rule: str) -> np.ndarray:
    """The section of each token; ``starts`` are the sections' first characters."""
    first = np.searchsorted(starts, begin, "right") - 1
    last = np.searchsorted(starts, np.maximum(end - 1, begin), "right") - 1
    if rule == "first":
        return first
    if rule == "last":
        return last
    # The section with most of the token's characters; the earlier one on a tie.
    best, held = first.copy(), np.minimum(end, np.append(starts, np.inf)[first + 1]) - begin
    for k in range(1, int((last - first).max(initial=0)) + 1):
        at = first + k
        inside = at <= last
        low = np.maximum(begin, starts[np.minimum(at, len(starts) - 1)])
        size = np.minimum(end, np.append(starts, np.inf)[np.minimum(at, len(starts) - 1) + 1]) - low
        better = inside & (size > held)
        best[better], held[better] = at[better], size[better]
    return best


def count_section_tokens(documents: DataFrame, ranks_file: str, rule: str = "first",
                         key: str = "doc_id", text: str = "text",
                         sections: str | None = None) -> DataFrame:
    """``key, section, start, end, n_tokens`` for every section of every document.

    ``sections`` names a column with the first characters of each document's sections, in order;
    text before the first of them belongs to it, and NULL or an empty list makes one section.
    Without that column sections are lines; a line end belongs to the line it ends.  ``start`` and
    ``end`` are code points.  Sections may be empty and then hold no token.  ``rule`` says which section gets a token that crosses a boundary: that of its
    ``first`` or ``last`` character, or the one with ``most`` of it.  NULL and empty texts have one
    empty section.  ``ranks_file`` holds the vocabulary as base64 tokens and ranks; its content
    travels with the tasks.  Repeated rows are counted each on their own.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    with open(ranks_file, "rb") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, shared.value.splitlines())}
        length = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            length[rank] = len(token)
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks,
                                     special_tokens={})
        for batch in batches:
            for low in range(0, len(batch), 256):
                out = [[], [], [], [], []]
                rows = batch.slice(low, 256)
                given = rows.column(2).to_pylist() if sections else [None] * len(rows)
                for doc, value, begins in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist(),
                                              given):
                    value = value or ""
                    data = np.frombuffer(value.encode(), np.uint8)
                    tokens = np.concatenate([np.asarray(encoding.encode_ordinary(p), np.int64)
                                             for p in _pieces(value)] or [np.zeros(0, np.int64)])
                    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                    stop = np.cumsum(length[tokens])
                    # A token may begin or end inside a character: it covers that character.
                    begin = np.minimum(chars[stop - length[tokens]], max(len(value) - 1, 0))
                    later = (np.array((begins or [])[1:], np.int64).clip(0, len(value)) if sections
                             else chars[np.flatnonzero(data == 10) + 1])
                    starts = np.append(0, later)
                    section = _assign(begin, np.maximum(chars[stop], begin + 1), starts, rule)
                    out[0] += [doc] * len(starts)
                    out[1].append(np.arange(len(starts)))
                    out[2].append(starts)
                    out[3].append(np.append(starts[1:], len(value)))
                    out[4].append(np.bincount(section, minlength=len(starts)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[0], batch.schema.types[0]), *[pa.array(np.concatenate(x)) for x in
                                                               out[1:]]],
                    [key, "section", "start", "end", "n_tokens"])

    kind = dict(documents.dtypes)[key]
    columns = [key, text] + ([F.col(sections).cast("array<long>")] if sections else [])
    return documents.select(*columns).mapInArrow(count, f"`{key}` {kind}, {SECTIONS}")


def count_field_tokens(records: DataFrame, ranks_file: str, fields: Sequence[str],
                       rule: str = "first", key: str = "doc_id", separator: str = "\n") -> DataFrame:
    """``key, field, n_tokens`` for each of several text columns of every record.

    The fields are encoded as one text, as a model reads them, with ``separator`` between two; it
    counts for the field before it.  NULL counts as empty.
    """
    texts = [F.coalesce(F.col(f), F.lit("")) for f in fields]
    starts = [F.lit(0)]
    for text in texts[:-1]:
        starts.append(starts[-1] + F.length(text) + len(separator))
    joined = records.select(F.col(key).alias("key"), F.concat_ws(separator, *texts).alias("text"),
                            F.array(*starts).alias("starts"))
    counts = count_section_tokens(joined, ranks_file, rule, "key", "text", "starts")
    names = F.array(*[F.lit(f) for f in fields])
    return counts.select(F.col("key").alias(key), names[F.col("section")].alias("field"), "n_tokens")


def _pieces(value: str) -> Iterator[str]:
    """The text in pieces that split where the vocabulary's pattern splits anyway.

    A space between two letters always begins a new part of the pattern, so cutting before it
    changes no token.  Without such a space the piece goes on.
    """
    low = 0
    while low < len(value):
        cut = low + PIECE
        while 0 < (cut := value.find(" ", cut)) < len(value) - 1:
            if value[cut - 1].isalpha() and value[cut + 1].isalpha():
                break
            cut += 1
        cut = len(value) if cut <= 0 or cut >= len(value) - 1 else cut
        yield value[low:cut]
        low = cut


def default_ranks() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
