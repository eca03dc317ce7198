"""Corpus pipeline: quality filtering, language filtering, near-deduplication, source mixing and tokenization.

Each stage reads the previous stage's output and is materialized as Parquet before the next one runs.
All stages except the last preserve the input schema, and every stage returns an empty result for an
empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewarden.llm import bpe, language, mixing, quality, simhash
from scorewarden.llm.corpus import TEXT, read_table, materialize_as_parquet
from scorewarden.llm.queries import SOURCE_WEIGHTS, load_production_vocabulary
from scorewarden.session import resolve_output_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, targeting those labelled as high quality.

    Null and blank texts are dropped. Duplicate rows of a document are either all kept or all dropped.
    """
    return quality.resample(docs, read_table(spark, sf_dir, "labels")).keep_selected(
        docs
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose detected language is among the corpus's language labels.

    Unlabelled documents can be kept. Texts with no letters are dropped; with no labels at all, the result is empty.
    """
    return language.fit_language_identifier(docs).keep_identified(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows, exact duplicates and near-duplicates, keeping one row (the smallest id) per group.

    Null and blank texts are treated as duplicates of each other.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the target source weights.

    Upsampled rows keep their id, null is treated as a separate source, and texts with no words are dropped.
    """
    return mixing.mix_documents(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as ``token_ids``; ``round_trip`` flags whether they decode to its text.

    Null text is encoded as an empty string.
    """
    hashed_df = docs.withColumn(
        "text_sha256", F.expr(f"sha2(coalesce({TEXT}, ''), 256)")
    )
    passthrough_columns = ("doc_id", "lang", "source", "text_sha256")
    return bpe.encode(
        hashed_df, load_production_vocabulary(), passthrough_columns, and_decode=True
    ).selectExpr(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(decoded, 256) = text_sha256 AS round_trip",
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final result.

    Each stage is written to a subdirectory of ``output``, which defaults to a new directory under the shared one.
    """
    output_dir = resolve_output_dir(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(
            stage(spark, docs, sf_dir), path=f"{output_dir}/{name}"
        )
    return docs
