"""Which tokens of two tokenizers cover the same bytes, in every document and over the corpus.

Each document is encoded as a whole by both tokenizers.  Where a token that starts with a space
begins in both at the same byte, both also end a token there, so the document can be cut into short
windows of token ids that align on their own.  The same windows recur all over a corpus: a task
aligns each one once and remembers it by its ids.

Links between a token of each kind are then counted over all documents.  The most widespread pairs,
a bounded number, are joined by a broadcast, so that no frequent pair lands in one task; the rare
rest is joined by a shuffle.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.tables import stored
from ordermart.llm.token_counts import PATTERN
from ordermart.llm.word_bpe import byte_symbols

#: Text that is aligned at a time; a longer document is taken on its own.
BLOCK_CHARS = 1 << 20
#: Token ids in the windows that a task remembers.
REMEMBERED_IDS = 2_000_000
#: Pairs that are joined by a broadcast at most.
FREQUENT_PAIRS = 200_000
#: So long a run of white space overflows the faster encoder's stack.
LONG_SPACE = re.compile(r"\s{5000}")
LINKS = "array<struct<a:int,b:int,n:int>>"


class ByteEncoder:
    """Token ids, and the bytes of each token, of a byte-level vocabulary in a JSON file."""

    def __init__(self, definition: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer
        value = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        ranks = {bytes(map(value.__getitem__, token)): i
                 for token, i in json.loads(definition)["model"]["vocab"].items()}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token
        self.fast = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.library = Tokenizer.from_str(definition)
        self.library.encode_special_tokens = True

    def __call__(self, text: str) -> list[int]:
        if LONG_SPACE.search(text):
            return self.library.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


class PieceEncoder:
    """Token ids, and the bytes of each token, of a model of text pieces with byte fallback.

    The model puts a space before the text.
    """

    def __init__(self, model: bytes) -> None:
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.tokens = [self._bytes(i) for i in range(self.model.get_piece_size())]

    def _bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        if self.model.is_byte(i):
            return bytes([int(piece[3:-1], 16)])
        return piece.replace("▁", " ").encode()

    def __call__(self, text: str) -> list[int]:
        return self.model.encode(text)


def align_window(ids: list[int], n: int, sizes: list[int], names: list[str],
                 ) -> tuple[str, int, list[int]]:
    """The groups of a window as text, their number, and its links: pairs that share bytes.

    ``ids`` holds ``n`` tokens of ``a``, then those of ``b``; ``sizes`` and ``names`` have the bytes and
    the written form of every id of both.  A group ends wherever both kinds of tokens end.  A link is
    written as ``a << 32 | b``.
    """
    links, whole = [], []
    i, j, first_a, first_b = 0, n, 0, n
    left = sizes[ids[0]] - sizes[ids[n]]  # bytes by which the current token of a ends later
    while True:
        links.append(ids[i] << 32 | ids[j])
        if left > 0:
            j += 1
            left -= sizes[ids[j]]
        elif left < 0:
            i += 1
            left += sizes[ids[i]]
        else:
            group = names[ids[first_a]]
            while first_a < i:
                first_a += 1
                group += "," + names[ids[first_a]]
            group += "|" + names[ids[first_b]]
            while first_b < j:
                first_b += 1
                group += "," + names[ids[first_b]]
            whole.append(group)
            i = first_a = i + 1
            if i == n:
                return ";".join(whole), len(whole), links
            j = first_b = j + 1
            left = sizes[ids[i]] - sizes[ids[j]]


class _Windows:
    """Aligned windows by their ids: text, number of groups, and links.

    Here the ids of ``b`` come after those of ``a``: they are raised by ``shift``.
    """

    def __init__(self, a_tokens: list[bytes], b_tokens: list[bytes]) -> None:
        self.shift = len(a_tokens)
        self.sizes = list(map(len, a_tokens + b_tokens))
        self.names = [*map(str, range(len(a_tokens))), *map(str, range(len(b_tokens)))]
        self.a_sizes, self.b_sizes = (np.asarray(list(map(len, tokens)))
                                      for tokens in (a_tokens, b_tokens))
        self.a_spaced, self.b_spaced = (np.asarray([t.startswith(b" ") for t in tokens])
                                        for tokens in (a_tokens, b_tokens))
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.texts: list[str] = []
        # All links one after the other, and each window's first one; no small objects to look after.
        self.groups, self.links, self.first, self.ids = array("q"), array("q"), array("q", [0]), 0

    def find(self, keys: list[bytes], a_counts: list[int]) -> np.ndarray:
        """The number of each window; a key holds its ids of ``a``, so many, then those of ``b``."""
        if self.ids > REMEMBERED_IDS:
            self.forget()
        known, found = self.known, []
        for key, n in zip(keys, a_counts):
            number = known.get(key)
            if number is None:
                ids = memoryview(key).cast("i").tolist()
                text, groups, links = align_window(ids, n, self.sizes, self.names)
                number = known[key] = len(self.texts)
                self.texts.append(text)
                self.groups.append(groups)
                self.links.extend(links)
                self.first.append(len(self.links))
                self.ids += len(ids)
            found.append(number)
        return np.asarray(found, np.int64)


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of many runs, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _align_block(a: list[list[int]], b: list[list[int]], windows: _Windows) -> tuple:
    """Per document: text of its groups, number of groups; and the links of all documents.

    Every document starts with a space in both kinds of tokens, so a window starts there.
    """
    flat_a, flat_b = (np.fromiter(chain.from_iterable(x), np.int32) for x in (a, b))
    ends_a, ends_b = np.cumsum(windows.a_sizes[flat_a]), np.cumsum(windows.b_sizes[flat_b])
    starts_a, starts_b = ends_a - windows.a_sizes[flat_a], ends_b - windows.b_sizes[flat_b]
    marked_a = np.flatnonzero(windows.a_spaced[flat_a])
    marked_b = np.flatnonzero(windows.b_spaced[flat_b])
    _, at_a, at_b = np.intersect1d(starts_a[marked_a], starts_b[marked_b], assume_unique=True,
                                   return_indices=True)
    first_a, first_b = marked_a[at_a], marked_b[at_b]
    size_a = np.diff(first_a, append=len(flat_a))
    size_b = np.diff(first_b, append=len(flat_b))
    # The ids of each window side by side: those of b after those of a.
    begin = np.cumsum(size_a + size_b) - size_a - size_b
    ids = np.empty(len(flat_a) + len(flat_b), np.int32)
    ids[_ragged(begin, size_a)] = flat_a
    ids[_ragged(begin + size_a, size_b)] = flat_b + windows.shift
    packed, low, high = ids.tobytes(), (4 * begin).tolist(), (4 * (begin + size_a + size_b)).tolist()
    found = windows.find([packed[i:j] for i, j in zip(low, high)], size_a.tolist())

    first = np.searchsorted(first_a, np.cumsum([0, *map(len, a)]))  # each document's first window
    texts = [windows.texts[i] for i in found.tolist()]
    joined = [";".join(texts[i:j]) for i, j in zip(first, first[1:])]
    groups = np.diff(np.concatenate([[0], np.cumsum(np.array(windows.groups)[found])])[first])
    starts = np.array(windows.first)
    sizes = np.diff(starts)[found]
    each = np.array(windows.links)[_ragged(starts[found], sizes)] - windows.shift
    document = np.repeat(np.repeat(np.arange(len(a)), np.diff(first)), sizes)
    return joined, groups, document, each


def _distinct_links(document: np.ndarray, links: np.ndarray, documents: int) -> tuple:
    """Offsets per document, the distinct links of each, and how often each occurs there."""
    order = np.lexsort((links, document))
    document, links = document[order], links[order]
    new = np.ones(len(links), bool)
    new[1:] = (links[1:] != links[:-1]) | (document[1:] != document[:-1])
    at = np.flatnonzero(new)
    return (np.searchsorted(document[at], np.arange(documents + 1)), links[at],
            np.diff(at, append=len(links)))


def align_tokens(documents: DataFrame, byte_vocabulary: str, piece_model: str,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """The alignment of each document: ``key, row, n_a, n_b, n_groups, n_links, groups, links``.

    ``a`` are the tokens of ``byte_vocabulary`` (a JSON file) for a space and the text, ``b`` those
    of ``piece_model``, which adds the space itself.  ``groups`` reads ``a1,a2|b1;a3|b2,b3``.
    ``links`` holds the distinct pairs of ids that share bytes, with the number ``n`` of such places.
    ``row`` numbers the rows, so that repeated keys stay apart; it is fixed once the result is
    stored.  NULL and empty texts, and texts that a tokenizer doesn't give back byte by byte, have no
    tokens: zeros, no groups and no links.
    """
    context = documents.sparkSession.sparkContext
    with open(byte_vocabulary, encoding="utf-8") as file:
        byte_file = context.broadcast(file.read())
    with open(piece_model, "rb") as file:
        piece_file = context.broadcast(file.read())

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_a, encode_b = ByteEncoder(byte_file.value), PieceEncoder(piece_file.value)
        windows = _Windows(encode_a.tokens, encode_b.tokens)
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for keys, texts in _blocks(batch):
                tokens = [_both(value, encode_a, encode_b) for value in texts]
                held = [i for i, (a, _) in enumerate(tokens) if a]
                groups, n_groups = [""] * len(texts), np.zeros(len(texts), np.int64)
                document, links = np.zeros(0, np.int64), np.zeros(0, np.int64)
                if held:
                    joined, n_groups[held], document, links = _align_block(
                        [tokens[i][0] for i in held], [tokens[i][1] for i in held], windows)
                    document = np.asarray(held)[document]
                    for i, value in zip(held, joined):
                        groups[i] = value
                offsets, pairs, n = _distinct_links(document, links, len(texts))
                pairs = pa.StructArray.from_arrays(
                    [pa.array((pairs >> 32).astype(np.int32)),
                     pa.array((pairs & 0xFFFFFFFF).astype(np.int32)), pa.array(n.astype(np.int32))],
                    ["a", "b", "n"])
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(row + np.arange(len(texts))),
                     *[pa.array([len(t[k]) for t in tokens], pa.int64()) for k in (0, 1)],
                     pa.array(n_groups), pa.array(np.bincount(document, minlength=len(texts))),
                     pa.array(groups, pa.string()),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs)],
                    ["key", "row", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])
                row += len(texts)

    kind = dict(documents.dtypes)[key]
    aligned = documents.select(key, text).mapInArrow(
        align, f"key {kind}, row long, n_a long, n_b long, n_groups long, n_links long, "
               f"groups string, links {LINKS}")
    return aligned.withColumnRenamed("key", key)


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list[str]]]:
    """Keys and texts of rows that together have about ``BLOCK_CHARS`` characters."""
    first, size, texts = 0, 0, []
    for i in range(len(batch)):
        texts.append(batch.column(1)[i].as_py() or "")
        size += len(texts[-1])
        if size >= BLOCK_CHARS or i == len(batch) - 1:
            yield batch.column(0).slice(first, len(texts)), texts
            first, size, texts = i + 1, 0, []


def _both(text: str, encode_a: ByteEncoder, encode_b: PieceEncoder) -> tuple[list[int], list[int]]:
    """The ids of both kinds, or none if either doesn't give a space and the text back."""
    if text:
        whole = (" " + text).encode()
        a, b = encode_a(" " + text), encode_b(text)
        if (b"".join(map(encode_a.tokens.__getitem__, a)) == whole
                and b"".join(map(encode_b.tokens.__getitem__, b)) == whole):
            return a, b
    return [], []


def count_links(aligned: DataFrame) -> DataFrame:
    """``a, b, documents, best``: in how many documents each pair is linked.

    ``best`` marks the pairs of an ``a`` that no other pair of it exceeds.
    """
    counts = (aligned.select(F.explode("links").alias("l")).groupBy("l.a", "l.b")
              .agg(F.count(F.lit(1)).alias("documents")))
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return counts.join(most, "a").select("a", "b", "documents",
                                         (F.col("documents") == F.col("most")).alias("best"))


def frequency_limit(counts: DataFrame, pairs: int = FREQUENT_PAIRS) -> int:
    """The smallest power of two that at most ``pairs`` pairs reach in documents."""
    level = F.floor(F.log2("documents")).cast("int")
    by_level = {r.level: r.n for r in counts.groupBy(level.alias("level"))
                .agg(F.count(F.lit(1)).alias("n")).collect()}  # one row for each power of two
    limit, total = max(by_level, default=0) + 1, 0
    while limit > 0 and total + by_level.get(limit - 1, 0) <= pairs:
        limit -= 1
        total += by_level.get(limit, 0)
    return 2 ** limit


def link_support(aligned: DataFrame, pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """``row, n_best, count_sum`` for every stored row of ``align_tokens`` that has links.

    ``n_best`` counts its links that are the best of their ``a``; ``count_sum`` adds up the number of
    documents of each of its links.
    """
    counts = stored(count_links(aligned), "link-counts")
    limit = frequency_limit(counts, pairs)
    links = aligned.select("row", F.explode("links").alias("l")).select("row", "l.a", "l.b", "l.n")
    frequent = F.broadcast(counts.where(F.col("documents") >= limit))
    rare = counts.where(F.col("documents") < limit)
    sums = [F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
            F.sum(F.col("n") * F.col("documents")).alias("count_sum")]
    parts = [links.join(frequent, ["a", "b"]).groupBy("row").agg(*sums),
             links.join(frequent, ["a", "b"], "left_anti").join(rare, ["a", "b"])
             .groupBy("row").agg(*sums)]
    return (parts[0].unionByName(parts[1]).groupBy("row")
            .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))


def default_files() -> tuple[str, str]:
    """The byte-level vocabulary and the piece model in the folder that ``TOKENIZER_DIR`` names."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
