"""Byte-pair encoding with word ends, and back, from a public tokenizer's vocabulary file.

A word starts as single bytes.  Its part boundaries and the merge rank of each adjacent pair lie
in two short lists side by side: the lowest rank is looked up, the boundary between its two parts
is deleted, and only the ranks on both sides are found anew.  Words are short and recur, so a task
encodes each distinct word once.  A word too long for that keeps its pairs in a heap instead, with
the same result.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Up to this many bytes a word's ranks are scanned for each merge.
SHORT = 128
#: Encoded words that a task remembers.
REMEMBERED = 200_000
#: Documents that are turned into Python strings at a time.
BLOCK = 256
NO_MERGE = 1 << 60
#: Characters whose class is the same in every version of Unicode: up to Cyrillic, general
#: punctuation, Chinese, Japanese and Korean.  Texts with others are split by the tokenizer library.
UNSETTLED = r"[^\x00-ͯЀ-ԯ‐-‧‰-⁞、-ゖァ-ヺ一-龥가-힣]"


def byte_symbols() -> list[str]:
    """The visible character that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves, the others for those from U+0100 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in visible else next(others)) for b in range(256)]


def merge_short(word: str, ends: str, ranks: dict[tuple[str, str], int]) -> list[str]:
    """The parts of ``word + ends``; ``ends`` never stands alone."""
    text, get = word + ends, ranks.get
    if len(word) < 2:
        return [text] if word else []
    bounds = [*range(len(word)), len(text)]
    near = [get(pair, NO_MERGE) for pair in zip(word, [*word[1:-1], text[len(word) - 1:]])]
    while near and (low := min(near)) < NO_MERGE:
        at = near.index(low)
        del bounds[at + 1], near[at]
        part = text[bounds[at]:bounds[at + 1]]
        if at:
            near[at - 1] = get((text[bounds[at - 1]:bounds[at]], part), NO_MERGE)
        if at < len(near):
            near[at] = get((part, text[bounds[at + 1]:bounds[at + 2]]), NO_MERGE)
    return [text[a:b] for a, b in zip(bounds, bounds[1:])]


def merge_long(word: str, ends: str, ranks: dict[tuple[str, str], int]) -> list[str]:
    """The same parts as ``merge_short``, in time that grows little faster than the word."""
    parts: list[str | None] = [*word[:-1], word[-1:] + ends]
    after = list(range(1, len(parts) + 1))
    before = list(range(-1, len(parts) - 1))
    rank = lambda i: (ranks.get((parts[i], parts[after[i]]), NO_MERGE)
                      if parts[i] is not None and after[i] < len(parts) else NO_MERGE)
    heap = [(r, i) for i in range(len(parts)) if (r := rank(i)) < NO_MERGE]
    heapq.heapify(heap)
    while heap:
        low, i = heapq.heappop(heap)
        if rank(i) != low:
            continue  # one of its parts has changed since
        gone = after[i]
        parts[i], parts[gone], after[i] = parts[i] + parts[gone], None, after[gone]
        if after[i] < len(parts):
            before[after[i]] = i
        for k in (before[i], i):
            if k >= 0 and (r := rank(k)) < NO_MERGE:
                heapq.heappush(heap, (r, k))
    return [p for p in parts if p is not None]


class _KnownWords(dict):
    """The ids of words seen lately; an unseen word is encoded when it is looked up."""

    def __init__(self, encode: Callable[[str], tuple[int, ...]]) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self.encode(word)
        if len(word) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids


class WordEncoder:
    """Encodes texts with the vocabulary, merges and split pattern of a tokenizer file."""

    def __init__(self, definition: str) -> None:
        import regex
        from tokenizers import Tokenizer
        spec = json.loads(definition)
        self.ids = spec["model"]["vocab"]
        self.ends = spec["model"]["end_of_word_suffix"] or ""
        self.ranks = {tuple(pair): i for i, pair in enumerate(spec["model"]["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.marks = (regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
                      if self.special else None)
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.unsettled = regex.compile(UNSETTLED)
        self.symbols = str.maketrans(dict(enumerate(byte_symbols())))
        library = Tokenizer.from_str(definition)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.known = _KnownWords(
            lambda word: self._merged(word.encode().decode("latin-1").translate(self.symbols)))

    def __call__(self, text: str) -> list[int]:
        if self.marks is None or not self.marks.search(text):
            return self._plain(text)
        return [i for piece in self.marks.split(text)
                for i in ([self.special[piece]] if piece in self.special else self._plain(piece))]

    def _plain(self, text: str) -> list[int]:
        if text.isascii():
            words = self.words.findall(text.lower())
        else:
            text = self.normalizer.normalize_str(text)
            if self.unsettled.search(text):
                return [i for symbols, _ in self.splitter.pre_tokenize_str(text)
                        for i in self._merged(symbols)]
            words = self.words.findall(text)
        known = self.known
        return list(chain.from_iterable([known[word] for word in words]))

    def _merged(self, symbols: str) -> tuple[int, ...]:
        merge = merge_short if len(symbols) <= SHORT else merge_long
        return tuple(self.ids[part] for part in merge(symbols, self.ends, self.ranks))


def encode_texts(documents: DataFrame, vocabulary: str, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``key, ids``: the token ids of every whole text, without added special tokens.

    ``vocabulary`` is the tokenizer's JSON file; its content travels with the tasks.  Strings of
    special tokens inside a text become those tokens, as in the tokenizer library.  NULL and empty
    texts, and texts of white space only, have no ids.  Repeated rows are encoded each on their own.
    """
    shared = _content(documents, vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(shared.value)
        for batch in batches:
            for low in range(0, len(batch), BLOCK):
                rows = batch.slice(low, BLOCK)
                ids = [encoder(value or "") for value in rows.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(ids, pa.list_(pa.int32()))], ["key", "ids"])

    kind = dict(documents.dtypes)[key]
    encoded = documents.select(key, text).mapInArrow(encode, f"key {kind}, ids array<int>")
    return encoded.select(F.col("key").alias(key), "ids")


def decode_ids(encoded: DataFrame, vocabulary: str, key: str = "doc_id") -> DataFrame:
    """``key, ids, decoded``: the tokens of ``ids`` as the vocabulary writes them, one space apart.

    Special tokens are kept.  No ids give an empty text, NULL gives NULL.
    """
    shared = _content(encoded, vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spec = json.loads(shared.value)
        names = {i: token for token, i in spec["model"]["vocab"].items()}
        names |= {t["id"]: t["content"] for t in spec["added_tokens"]}
        tokens = pa.array([names.get(i, "") for i in range(max(names) + 1)])
        for batch in batches:
            for low in range(0, len(batch), BLOCK):
                rows = batch.slice(low, BLOCK)
                ids = rows.column(1)
                sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
                offsets = pa.array([0, *sizes.cumsum()], pa.int32())
                words = pa.ListArray.from_arrays(offsets, tokens.take(ids.flatten()))
                text = pc.if_else(ids.is_null(), None, pc.binary_join(words, " "))
                yield pa.RecordBatch.from_arrays([rows.column(0), ids, text],
                                                 ["key", "ids", "decoded"])

    kind = dict(encoded.dtypes)[key]
    decoded = encoded.select(key, "ids").mapInArrow(
        decode, f"key {kind}, ids array<int>, decoded string")
    return decoded.select(F.col("key").alias(key), "ids", "decoded")


def _content(df: DataFrame, path: str):
    with open(path, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def default_vocabulary() -> str:
    """The vocabulary with word ends in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
