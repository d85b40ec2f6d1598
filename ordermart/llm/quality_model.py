"""A learned quality score: supervised subword embeddings.

Every word and every short byte sequence inside a word has a vector, found by hashing.  A
document is the average of its vectors, and a softmax layer turns that into the chance that a
reader would mark it as good.  Training is stochastic gradient descent in numpy on a bounded
sample of labelled documents; scoring runs over whole texts on the executors.

Since only two classes are told apart, the softmax of an average of vectors depends on one number
per vector.  Scoring looks up these numbers, which gives the same result as the vectors would.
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


@dataclass(frozen=True)
class Training:
    #: At most so many labelled documents are learned from, picked by a hash of their ids ...
    documents: int = 4000
    #: ... among those of at most so many bytes.  Together they bound the driver's memory.
    document_bytes: int = 32_768
    buckets: int = 1 << 16
    dimensions: int = 8
    epochs: int = 8
    rate: float = 0.05
    seed: int = 7
    #: One of so many sampled documents is set aside, to fit the scale and shift of the score.
    aside: int = 5


@dataclass(frozen=True)
class Model:
    """``scores[feature]`` averaged over a text, plus ``bias``, is the log odds of label 1."""

    scores: np.ndarray
    bias: float


#: Lengths of the byte sequences; blanks mark where a word begins or ends.
GRAMS = (4,)
#: The bucket of a pair of equal words, one for all words, so that stuttering can be learned.
AGAIN = 0


def features(data: np.ndarray, offsets: np.ndarray, hasher: tb.SpanHasher, buckets: int,
             ) -> list[tuple[np.ndarray, np.ndarray]]:
    """(position, bucket) arrays of all words, pairs of equal words and byte sequences.

    Positions in the block ascend within each array.
    """
    starts, ends = tb.word_spans(data, offsets)
    mask = np.uint64(buckets - 1)
    words = hasher(data, starts, ends)
    document = np.searchsorted(offsets, starts, "right")
    again = starts[1:][(words[1:] == words[:-1]) & (document[1:] == document[:-1])]
    found = [(starts, (words & mask).astype(np.int64)), (again, np.full(len(again), AGAIN))]
    blank = tb.SPACE[data]
    wide = np.where(blank, 32, data).astype(np.uint64)
    for n in GRAMS:
        size = len(data) - n + 1
        if size <= 0:
            continue
        packed, broken = np.full(size, n, np.uint64), np.zeros(size, bool)
        for k in range(n):
            packed = (packed << np.uint64(8)) | wide[k:k + size]
            if 0 < k < n - 1:
                broken |= blank[k:k + size]
        for bound in offsets[1:-1]:  # not across two documents
            broken[max(0, int(bound) - n + 1):int(bound)] = True
        at = np.flatnonzero(~broken)
        hashed = packed[at] * np.uint64(0x9E3779B97F4A7C15)
        found.append((at, ((hashed >> np.uint64(40)) & mask).astype(np.int64)))
    return found


def train(texts: list[str], labels: np.ndarray, how: Training = Training()) -> Model:
    """Learn from texts and their 0/1 labels.  Without both labels the score is the base rate."""
    rng, hasher = np.random.default_rng(how.seed), tb.SpanHasher()
    rate = (labels.sum() + 1) / (len(labels) + 2)
    bias = np.array([0.0, np.log(rate / (1 - rate))])
    if len(np.unique(labels)) < 2:
        return Model(np.zeros(how.buckets, np.float32), float(bias[1]))
    vectors = rng.uniform(-1, 1, (how.buckets, how.dimensions)) / how.dimensions
    output = rng.uniform(-1, 1, (how.dimensions, 2))
    seen, seen_output = np.full(how.buckets, 1e-8), 1e-8
    for epoch in range(how.epochs):
        for i in rng.permutation(len(texts)):
            data = np.frombuffer(texts[i].encode(), np.uint8)
            found = np.concatenate([b for _, b in features(data, np.array([0, len(data)]), hasher,
                                                           how.buckets)])
            if not len(found):
                continue
            ids, share = np.unique(found, return_counts=True)
            share = share / len(found)
            average = share @ vectors[ids]
            odds = np.exp(average @ output + bias - (average @ output + bias).max())
            error = odds / odds.sum() - (np.arange(2) == labels[i])
            step = np.outer(share, output @ error)
            outer = np.outer(average, error)
            # Steps shrink with what a vector has already learned, so rare features keep up.
            seen[ids] += (step ** 2).mean(1)
            seen_output += (outer ** 2).mean()
            vectors[ids] -= how.rate * step / np.sqrt(seen[ids])[:, None]
            output -= how.rate * outer / np.sqrt(seen_output)
            bias -= how.rate * 0.1 * error
    return Model((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32),
                 float(bias[1] - bias[0]))


def log_odds(model: Model, data: np.ndarray, offsets: np.ndarray, hasher: tb.SpanHasher) -> np.ndarray:
    """The log odds of label 1 for each document of a block."""
    total, count = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
    for at, bucket in features(data, offsets, hasher, len(model.scores)):
        sums = np.concatenate([[0.0], np.cumsum(model.scores[bucket], dtype=np.float64)])
        cuts = np.searchsorted(at, offsets)
        total += np.diff(sums[cuts])
        count += np.diff(cuts)
    return total / np.maximum(count, 1) + model.bias


def calibrate(model: Model, texts: list[str], labels: np.ndarray) -> Model:
    """The model with its log odds stretched and shifted to fit texts that it hasn't learned from.

    Both labels weigh alike, however rare one of them is: a score of 0.5 is as typical of one as of
    the other.
    A logistic regression on one number; its targets stay a little short of 0 and 1, so that it
    ends even if the labels are told apart without an error.  Without both labels nothing changes.
    """
    good = labels == 1
    if not len(labels) or good.all() or not good.any():
        return model
    hasher = tb.SpanHasher()
    odds = np.array([log_odds(model, np.frombuffer(t.encode(), np.uint8), np.array([0, len(t.encode())]),
                              hasher)[0] for t in texts])
    centre, spread = odds.mean(), odds.std() or 1.0
    x = np.column_stack([(odds - centre) / spread, np.ones(len(odds))])
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    share = np.where(good, 0.5 / good.mean(), 0.5 / (~good).mean())
    loss = lambda w: (share * (np.logaddexp(0, x @ w) - target * (x @ w))).sum() + 1e-3 * w @ w
    weights = np.zeros(2)
    for _ in range(100):
        chance = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (share * (chance - target)) + 2e-3 * weights
        bend = (x * (share * chance * (1 - chance))[:, None]).T @ x + 2e-3 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-9:
            step = step / 2
        weights = weights - step
        if np.abs(step).max() < 1e-9:
            break
    scale, shift = weights[0] / spread, weights[1] - weights[0] * centre / spread
    if scale <= 0:  # the score tells nothing about the labels set aside
        return model
    return Model((model.scores * scale).astype(np.float32), float(model.bias * scale + shift))


def fit(documents: DataFrame, labels: DataFrame, how: Training = Training()) -> Model:
    """``doc_id, text`` and ``doc_id, label`` -> a model.  Rows without a 0/1 label are ignored."""
    usable = labels.where("label in (0, 1) and doc_id is not null").select("doc_id", "label")
    # The ids are picked first, so that only the texts of the sample ever move.
    sample = stored(usable.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(how.documents),
                    "labelled-sample")
    # One text per id and label, so that no more than the sample reaches the driver.
    rows = (documents.select("doc_id", "text").where(F.octet_length("text") <= how.document_bytes)
            .join(sample, "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))
            .toPandas().sort_values(["doc_id", "label"]))
    texts, values = rows["text"].to_numpy(object), rows["label"].to_numpy(np.int64)
    aside = np.arange(len(rows)) % how.aside == 0
    model = train(texts[~aside].tolist(), values[~aside], how)
    return calibrate(model, texts[aside].tolist(), values[aside])


def score_documents(documents: DataFrame, model: Model, text: str = "text",
                    column: str = "score") -> DataFrame:
    """``documents`` with a score from 0 to 1, the chance of label 1; ``column`` is replaced.

    Whole texts are scored, whatever their length.  NULL and empty texts have no features and
    get the score that the bias alone gives.
    """
    documents = documents.drop(column)
    schema = documents.select("*", F.lit(0.0).alias(column)).schema
    shared = documents.sparkSession.sparkContext.broadcast((model.scores, model.bias))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, hasher = Model(*shared.value), tb.SpanHasher()
        for batch in batches:
            for first, end, data, offsets in tb.text_blocks(
                    batch.column(batch.schema.get_field_index(text)), 1 << 19):
                odds = log_odds(model, data, offsets, hasher)
                rows = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(1 / (1 + np.exp(-odds)))],
                                                 [*batch.schema.names, column])

    return documents.mapInArrow(score, schema)
