"""Entry points that run each corpus operator on a full table from a data directory, with production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewarden.functions.expressions import is_true, aliased_columns
from scorewarden.llm import (
    bpe,
    chat,
    language,
    licenses,
    likelihood,
    mixing,
    quality,
    search,
    simhash,
)
from scorewarden.llm.corpus import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (1, 2, 3)


def load_production_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual byte-level vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / RANK_FILE
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained on three of four folds."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_held_out(4)
    )
    predictions = language.fit_language_identifier(
        docs.filter("NOT held_out")
    ).identify(docs)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document and the usage they permit."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", *licenses.RESULT_COLUMNS
    )


def select_by_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and resampling decision, using those labelled good as the target."""
    return quality.resample(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    ).decisions


def search_exactly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 inner products for every hundredth embedding, after quantisation."""
    vectors = search.quantize_vectors(read_table(spark, data_dir, "embeddings"))
    return search.exact_top_k(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def search_approximately(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 inner products for every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search.approximate_top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all conversations into formatted training windows with their loss spans."""
    return chat.format_windows(read_table(spark, data_dir, "conversations"))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Parse formatted windows and hash each conversation's turns and loss-span text.

    SHA-256 doesn't support partial aggregation, so this check, unlike formatting, collects a conversation into one row.
    """
    lines = r"array_join(transform(new_turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    aggs = aliased_columns(
        n_turns="sum(size(new_turns))",
        parts=f"sort_array(collect_list(struct(first_turn, {lines} AS lines, loss_text)))",
        loss_chars="sum(length(loss_text))",
        formatted_chars="sum(length(text))",
        n_windows="count(*)",
    )
    conversations = chat.parse_windows(windows).groupBy("conv_id").agg(*aggs)
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(parts.lines, ''), 256) AS turns_sha256",
        "loss_chars",
        "sha2(array_join(parts.loss_text, ''), 256) AS loss_sha256",
        "formatted_chars",
        "n_windows",
    )


def plan_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix of sources."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip every document through the tokenizer, and hash the token ids and the decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    decoded = bpe.encode(
        docs, load_production_vocabulary(tokenizer_dir), and_decode=True
    )
    digests = aliased_columns(
        n_tokens="bigint(size(token_ids))",
        ids_sha256="sha2(array_join(CAST(token_ids AS array<string>), ','), 256)",
        decoded_sha256="sha2(decoded, 256)",
    )
    return decoded.select("doc_id", *digests)


def score_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a recurrent language model trained on six of seven folds."""
    return likelihood.train_and_score(
        read_table(spark, data_dir, "documents"), ~_is_held_out(7)
    )[1]


def _is_held_out(n_folds: int) -> Column:
    """Return a predicate for documents in the test fold. A document with a null id is never held out."""
    return F.expr(is_true(f"crc32(string(doc_id)) % {n_folds} = 2"))
