"""Predefined queries that run each operator on a directory of tables with production parameters.

Where an operator returns text or token ids, its query returns their digests for easy comparison.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starmart.llm.batches import Batches, rebatch_by_bytes
from starmart.llm.bpe import Vocabulary, decode, encode
from starmart.llm.chat import ChatTemplate, format_conversations
from starmart.llm.corpus import settle
from starmart.llm.decontamination import detect_contamination
from starmart.llm.lines import dedup_lines
from starmart.llm.main_text import extract_main_text
from starmart.llm.near_duplicates import find_near_duplicate_groups
from starmart.llm.sentence_svm import ToxicityModel
from starmart.llm.sharding import assign_shards, build_even_layout, shard_for_key
from starmart.llm.substrings import dedup_substrings
from starmart.llm.top_k import quantize, top_k
from starmart.llm.toxicity import score_toxicity, train_toxicity_model

SHARDS = 8
TOKENIZER_FILE = "word_bpe_49k.json"

# Hold out the labels of 20% of document ids from training, for model evaluation.
_HOLDOUT_CONDITION = "crc32(CAST(doc_id AS string)) % 5 = 0"

_CHAT_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def compute_token_digests(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Hash each document's token ids and decoded text. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    vocabulary = Vocabulary.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    encoded = encode(docs, vocabulary).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "ids",
    )
    return (
        decode(encoded, vocabulary)
        .withColumn("decoded_sha256", F.sha2("text", 256))
        .drop("text")
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return compute_token_digests(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def compute_chat_digests(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 4096,
) -> DataFrame:
    """Format each conversation, then hash the turns and loss-span text parsed back from the output."""
    formatted = format_conversations(turns, template, turns_per_part)
    # Hashing is sequential, so all parts of a conversation must stream through one task in order.
    multipart = (
        formatted.where("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    digest_fn = partial(_digest_chats, template)
    schema = from_arrow_schema(_CHAT_DIGEST_SCHEMA)
    return (
        formatted.where("n_parts = 1")
        .mapInArrow(digest_fn, schema)
        .union(multipart.mapInArrow(digest_fn, schema))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated and which benchmark items it contains."""
    return detect_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def unrepeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words seen in earlier documents, and return word counts and text digests."""
    deduped = dedup_substrings(read_table(spark, data_dir, "documents"), min_words=13)
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards in two regions, and report their shards after adding a ninth in a new region."""
    docs = read_table(spark, data_dir, "documents")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    doc_stats = docs.select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("crc"),
    )
    return assign_shards(
        settle(doc_stats),
        "doc_id",
        build_even_layout(SHARDS),
        tie_break=["size", "crc"],
    ).select(
        "doc_id",
        "size",
        F.col("crc").alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key(F.col("doc_id"), build_even_layout(SHARDS + 1)).alias(
            "grown_shard"
        ),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by quantised inner product, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding")).alias("vector")
    )
    return top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint documents by three-word shingles and group near-duplicates within Hamming distance 3."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicates of earlier lines from each document."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents outside the holdout set."""
    labels = read_table(spark, data_dir, "labels").where(f"NOT {_HOLDOUT_CONDITION}")
    return train_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and holdout flag."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, toxicity_model(spark, data_dir))
    return scored.selectExpr(
        "doc_id",
        f"{_HOLDOUT_CONDITION} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def _digest_chats(template: ChatTemplate, batches: Batches) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in rebatch_by_bytes(batches) for part in batch.to_pylist())
    digests = (
        _digest_chat(template, *conversation)
        for conversation in groupby(parts, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, 4096)):
        yield pa.record_batch(
            [list(column) for column in zip(*rows)], schema=_CHAT_DIGEST_SCHEMA
        )


def _digest_chat(
    template: ChatTemplate, conv_id: int | None, parts: Iterator[dict]
) -> tuple:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns = template.parse(part["text"])
        loss_text = "".join(
            template.unescape(part["text"][span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(part["text"])
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
