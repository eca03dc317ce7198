"""Word-level processing of a corpus in Spark, with results joined back to the source documents.

One row per occurrence would make both shuffles several times the size of the corpus and cause skew on frequent words
such as "the". Occurrences are therefore aggregated first by dictionary encoding: a block of documents stores each
distinct word once, at an index called a *slot*, and each document is a list of slots. Only the (block, slot, word) rows
are shuffled. Documents are bucketed by block, so they are not shuffled when the results are joined back.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorewarden.llm.corpus import TEXT
from scorewarden.llm.kernels.blocks import (
    AssembleFunction,
    SplitFunction,
    index_words,
    reassemble_documents,
)
from scorewarden.session import resolve_output_dir, parallelism

BLOCK_BYTES = 40 << 20
MAX_BLOCKS_PER_TASK = 1 << 24


@dataclass(frozen=True)
class WordBlocks:
    """Dictionary-encoded documents and their per-block vocabularies.

    ``words`` has the columns ``block``, ``slot``, ``word`` (binary) and ``n`` (occurrences in counted documents).
    """

    documents: DataFrame
    words: DataFrame

    def join_back(
        self, word_features: DataFrame, assemble: AssembleFunction, result_ddl: str
    ) -> DataFrame:
        """Return one row per document, with its passthrough columns and the columns defined by ``result_ddl``.

        ``word_features`` must have one row per row of ``words``, keyed by ``block`` and ``slot``. For each batch of
        documents, ``assemble`` receives the remaining columns for each word in text order, and the document boundaries.
        """

        def reassemble_block(documents: pa.Table, block_features: pa.Table) -> pa.Table:
            return reassemble_documents(documents, block_features, assemble)

        schema = StructType(
            [self.documents.schema["carried"], *StructType.fromDDL(result_ddl)]
        )
        joined = (
            self.documents.groupBy("block")
            .cogroup(word_features.groupBy("block"))
            .applyInArrow(reassemble_block, schema)
        )
        return joined.select("carried.*", *schema.names[1:])


def word_blocks(
    docs: DataFrame,
    split: SplitFunction,
    carried: list[str],
    counted: Column | None = None,
) -> WordBlocks:
    """Tokenize ``text`` in a single pass without a shuffle, and write the blocks to the shared directory."""
    counted = F.lit(False) if counted is None else counted
    rows = docs.select(
        F.struct(*carried).alias("carried"),
        counted.alias("counted"),
        F.expr(TEXT).alias("text"),
    )
    index_fields = StructType.fromDDL(
        "slots binary, words array<binary>, counts array<bigint>"
    )
    schema = StructType(
        [*StructType.fromDDL("block bigint"), rows.schema["carried"], *index_fields]
    ).toNullable()

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return index_words(
            batches,
            split,
            count(TaskContext.get().partitionId() * MAX_BLOCKS_PER_TASK),
            BLOCK_BYTES,
        )

    blocks = _materialize_bucketed(rows.mapInArrow(index_partition, schema), "block")
    documents = blocks.filter("slots IS NOT NULL").selectExpr(
        "block AS block", "carried", "slots"
    )
    words = blocks.selectExpr("block", "counts", "posexplode(words) AS (slot, word)")
    return WordBlocks(
        documents,
        words.selectExpr("block AS block", "slot", "word", "counts[slot] AS n"),
    )


def _materialize_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Write rows to the shared directory, bucketed by ``key`` so that grouping by it later avoids a shuffle.

    Spark reads bucketing metadata only from its catalog. The table is dropped once resolved; its data files remain.
    """
    spark = rows.sparkSession
    table_name = f"word_blocks_{uuid.uuid4().hex}"
    n_buckets = min(
        parallelism(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    options = {
        "path": resolve_output_dir(spark, None),
        "compression": "zstd",
        "parquet.enable.dictionary": "false",
    }
    rows.write.bucketBy(n_buckets, key).saveAsTable(
        table_name, format="parquet", **options
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
