"""Jobs that apply the operators to a folder of tables and report digests of the results.

Each function takes the session and a folder that holds ``documents.parquet`` and, where the
job needs them, ``benchmark``, ``labels`` or ``conversations``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import chat, decontamination, mixing, near_duplicates, quality_model
from ordermart.llm import personal_data, quality_rules, repeats, sharding, token_alignment
from ordermart.llm import token_counts, whitening, word_bpe
from ordermart.llm.tables import read_table, stored

#: Equal shards; the same records are also placed with one shard more.
SHARDS = 8


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and position of every document, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    records = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    records = sharding.assign_shards(records, "doc_id", [1.0] * SHARDS)
    records = sharding.assign_shards(records, "doc_id", [1.0] * (SHARDS + 1), "grown_shard")
    return sharding.number_within_shards(records).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def find_document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in personal_data.PATTERN_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(F.col("fixed")).cast("binary"), 256)
                        .alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def count_line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of every line of every document, each document encoded as a whole."""
    return token_counts.count_section_tokens(read_table(spark, folder, "documents"),
                                             token_counts.default_ranks())


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    frame = stored(mixing.sampling_frame(read_table(spark, folder, "documents")), "mix-frame")
    taken = mixing.copies_in_mix(frame, mixing.plan_mix(frame))
    return taken.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the long strings that also occur elsewhere."""
    left = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes",
                       (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates.link_near_duplicates(read_table(spark, folder, "documents"))


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The learned quality of every document; a fifth of the ids is never learned from."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5, F.lit(0))
    labels = (read_table(spark, folder, "labels").where(fold != 0)
              .select("doc_id", F.col("quality").alias("label")))
    scored = quality_model.score_documents(documents, quality_model.fit(documents, labels))
    return scored.select("doc_id", (fold == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def judge_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures of every document, and whether line-first cleaning keeps it."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return quality_rules.judge_documents(documents).drop("text")


def find_benchmark_text(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items and the number of words that leaked into each document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = stored(decontamination.find_contamination(
        documents, read_table(spark, folder, "benchmark")).select(
            F.col("doc_id").alias("key"), "text_hash",
            decontamination.words_hit(F.col("hits")).alias("hit"), "items"), "benchmark-hits")
    counted = documents.select(F.col("doc_id").alias("key"), F.xxhash64("text").alias("text_hash"),
                               F.size(decontamination.words(F.col("text"))).alias("n_words"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return decontamination.keep_matching(counted, found, "left").select(
        F.col("key").alias("doc_id"), F.col("n_words").cast("long"),
        F.coalesce("hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        F.col("hit").isNotNull().alias("contaminated"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of every embedding, one row for each.

    Entries are first rounded down to 64ths and written as whole numbers, so sums are exact.
    """
    valid = read_table(spark, folder, "embeddings").select(
        "vec_id", whitening.finite_vector("embedding").alias("embedding")).dropna(subset="embedding")
    numbers = valid.select("vec_id", F.transform(
        "embedding", lambda c: F.floor(c * 64) + 1_000_000).alias("x"))
    return whitening.whiten(numbers, key="vec_id", vector="x", components=16, weighted=False).select(
        "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")


def align_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common their links are."""
    aligned = token_alignment.align_tokens(read_table(spark, folder, "documents"),
                                           *token_alignment.default_files())
    digest = F.when(F.col("groups") != "", F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    aligned = stored(aligned.withColumn("groups", digest), "token-alignment")
    common = token_alignment.link_support(aligned)
    return aligned.join(common, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")],
        F.col("groups").alias("groups_sha256"))


def encode_and_decode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    vocabulary = word_bpe.default_vocabulary()
    encoded = word_bpe.encode_texts(read_table(spark, folder, "documents"), vocabulary)
    return word_bpe.decode_ids(encoded, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads turns and trained text back from the examples."""
    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
              "loss_sha256 string, formatted_chars long")

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in schema.split(", ")]
        state = None  # conversation, turns, their hash, loss characters, their hash, all characters

        def row() -> list[tuple]:
            return [] if state is None else [(state[0], state[1], state[2].hexdigest(), state[3],
                                              state[4].hexdigest(), state[5])]

        for batch in batches:
            out = []
            for e in batch.itertuples(index=False):
                if e.example == 0:
                    out += row()
                    conv = None if pd.isna(e.conv_id) else int(e.conv_id)
                    state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in chat.parse_turns(e.text[e.first_new:]):
                    state[1] += 1
                    state[2].update(f"{role}\n{text}\n".encode())
                loss = chat.unescape(e.text[e.loss_start:e.loss_end])
                state[3] += len(loss)
                state[4].update(loss.encode())
                state[5] += len(e.text)
            yield pd.DataFrame(out, columns=columns).astype({"conv_id": "Int64"})
        yield pd.DataFrame(row(), columns=columns).astype({"conv_id": "Int64"})

    return chat.format_conversations(turns).mapInPandas(digest, schema)
