"""Document likelihood scoring with a GRU language model trained on the corpus.

Text is tokenised on ASCII whitespace, with A-Z lowercased and one end token per document. The network's vocabulary
holds the most frequent words and maps all others to a single *rare* symbol. That symbol's probability is distributed
over the rare words by their exact corpus counts with add-one smoothing, reserving one pseudocount for unseen words.
The model therefore covers every word in the corpus, while the counts stay in a Spark table regardless of their size.

Training runs for one epoch, split into a few phases. In each phase, every task trains a replica of the network on its
own partition, and the weights are averaged. Each phase starts from materialised symbols and the previous average, so
failed tasks can be retried safely.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewarden.functions.expressions import aliased_columns
from scorewarden.llm.corpus import materialize_as_parquet, sum_sparse_entries
from scorewarden.llm.kernels.gru import (
    END,
    Network,
    Trainer,
    initialize_network,
    log_likelihoods,
)
from scorewarden.llm.kernels.text import (
    lower_words,
    pack_segments,
    segment_sums,
    unpack_segments,
    to_sparse_entries,
)
from scorewarden.llm.words import WordBlocks, word_blocks
from scorewarden.session import create_local_df

RARE, FIRST_WORD = END + 1, END + 2
SYMBOL_DTYPE = np.dtype("<u2")
# Minimum frequency and maximum length for a word to be included in the network's vocabulary.
MIN_VOCAB_WORD_COUNT = 3
MAX_VOCAB_WORD_BYTES = 256
# Weights are averaged in fixed point at this resolution, so the sum doesn't depend on task order.
WEIGHT_UNIT = 2.0**-48


@dataclass(frozen=True)
class ModelSettings:
    """Model hyperparameters. ``window`` is the number of steps of truncated backpropagation through time.

    Each of the ``phases`` uses twice as many documents as the previous one, so replicas are averaged most often early
    in training, when the weights change fastest.
    """

    n_symbols: int = 4096
    n_classes: int = 48
    units: int = 16
    window: int = 16
    phases: int = 4
    learning_rate: float = 0.02
    seed: int = 42

    def __post_init__(self) -> None:
        if not FIRST_WORD <= self.n_symbols <= np.iinfo(SYMBOL_DTYPE).max:
            raise ValueError(
                f"n_symbols must lie between {FIRST_WORD} and {np.iinfo(SYMBOL_DTYPE).max}"
            )


@dataclass(frozen=True)
class WordCounts:
    """Word statistics of the training corpus.

    ``table`` has the columns ``word`` and ``total``. ``named_words`` is the network's vocabulary, by descending count.
    """

    table: DataFrame
    named_words: dict[bytes, int]
    n_words: int
    n_distinct_words: int
    n_documents: int

    @property
    def n_tokens(self) -> int:
        return self.n_words + self.n_documents

    @property
    def n_rare_words(self) -> int:
        return self.n_words - sum(self.named_words.values())


@dataclass(frozen=True)
class LanguageModel:
    counts: WordCounts
    network: Network

    def score(self, docs: DataFrame) -> DataFrame:
        """Score new documents, returning the same score columns as ``train_and_score``."""
        return _score_documents(
            _encode_documents(_build_word_blocks(docs, F.lit(False)), self.counts), self
        )


def train_and_score(
    docs: DataFrame, is_train: Column, settings: ModelSettings = ModelSettings()
) -> tuple[LanguageModel, DataFrame]:
    """Train on the rows where ``is_train`` is true, then score the full text of every row.

    The output has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` and ``score`` (the text's log10 probability under an add-one unigram model and under the network)
    and ``perplexity``.

    Null or empty text consists of only the end token. Duplicate rows are counted and scored individually. Vocabulary
    frequency ties are broken by byte order. With no training rows, all tokens are unknown and the network keeps its
    initial weights. Other columns are ignored, and empty input yields no scores.
    """
    blocks = _build_word_blocks(docs, F.coalesce(is_train, F.lit(False)))
    counts = _count_words(blocks, settings.n_symbols - FIRST_WORD)
    phase_expr = f"length(bin(1 + pmod(xxhash64({settings.seed}, doc_id, symbols), {2**settings.phases - 1})))"
    encoded_docs = materialize_as_parquet(
        _encode_documents(blocks, counts).select(
            "*", *aliased_columns(phase=f"IF(trains, {phase_expr}, 0)")
        ),
        "phase",
    )

    frequencies = np.array(
        [counts.n_documents, counts.n_rare_words, *counts.named_words.values()]
    )
    network = initialize_network(
        frequencies, settings.n_classes, settings.units, settings.seed
    )
    for phase in range(1, settings.phases + 1):
        learning_rate = settings.learning_rate / phase**0.5
        network = _train(
            encoded_docs.filter(f"phase = {phase}"),
            network,
            learning_rate,
            settings.window,
            counts.n_tokens,
        )
    model = LanguageModel(counts, network)
    return model, _score_documents(encoded_docs, model)


def _build_word_blocks(docs: DataFrame, is_train: Column) -> WordBlocks:
    flagged_docs = docs.select("doc_id", "text", is_train.alias("trains"))
    return word_blocks(flagged_docs, lower_words, ["doc_id", "trains"], F.col("trains"))


def _count_words(blocks: WordBlocks, max_vocab_size: int) -> WordCounts:
    word_totals = materialize_as_parquet(
        blocks.words.filter("n > 0")
        .groupBy("word")
        .agg(*aliased_columns(total="sum(n)"))
    )
    n_words, n_distinct_words = word_totals.selectExpr(
        "coalesce(sum(total), 0)", "count(*)"
    ).first()
    vocab_candidates = word_totals.filter(
        f"total >= {MIN_VOCAB_WORD_COUNT} AND length(word) <= {MAX_VOCAB_WORD_BYTES}"
    )
    vocab_counts = {
        bytes(word): total
        for word, total in vocab_candidates.orderBy(F.desc("total"), "word").take(
            max_vocab_size
        )
    }
    return WordCounts(
        word_totals,
        vocab_counts,
        n_words,
        n_distinct_words,
        blocks.documents.filter("carried.trains").count(),
    )


def _encode_documents(blocks: WordBlocks, counts: WordCounts) -> DataFrame:
    """Encode each document as symbol ids and compute the score components that depend only on word counts."""
    n_documents = counts.n_documents
    n_types = counts.n_distinct_words + (counts.n_documents > 0)
    unigram_denominator = counts.n_tokens + n_types + 1
    rare_denominator = (
        counts.n_rare_words + counts.n_distinct_words - len(counts.named_words) + 1
    )

    def encode_batch(
        word_features: pa.RecordBatch, word_offsets: np.ndarray
    ) -> dict[str, pa.Array]:
        totals = np.insert(
            word_features["total"].to_numpy(), word_offsets[1:], n_documents
        )
        symbols = np.insert(
            word_features["symbol"].to_numpy().astype(SYMBOL_DTYPE),
            word_offsets[1:],
            END,
        )
        offsets = word_offsets + np.arange(len(word_offsets))
        log_counts = np.log10(totals + 1)
        return {
            "symbols": pack_segments(symbols, offsets),
            "n_tokens": np.diff(offsets),
            "n_known": segment_sums(totals > 0, offsets),
            "base_score": segment_sums(
                log_counts - np.log10(unigram_denominator), offsets
            ),
            "rare_score": segment_sums(
                (log_counts - np.log10(rare_denominator)) * (symbols == RARE), offsets
            ),
        }

    vocab = create_local_df(
        counts.table.sparkSession,
        enumerate(counts.named_words, FIRST_WORD),
        "symbol int, word binary",
    )
    word_features = blocks.words.join(counts.table, "word", "left").join(
        F.broadcast(vocab), "word", "left"
    )
    word_features = word_features.select(
        "block",
        "slot",
        *aliased_columns(
            total="coalesce(total, 0)", symbol=f"coalesce(symbol, {RARE})"
        ),
    )
    result_schema = "symbols binary, n_tokens bigint, n_known bigint, base_score double, rare_score double"
    return blocks.join_back(word_features, encode_batch, result_schema)


def _train(
    encoded_docs: DataFrame,
    network: Network,
    learning_rate: float,
    window: int,
    n_tokens: int,
) -> Network:
    """Run one training phase and average the per-partition networks, weighted by their token counts."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(network, learning_rate, window)
        for batch in batches:
            trainer.learn(unpack_segments(batch["symbols"], SYMBOL_DTYPE)[0])
        weighted_params = np.append(trainer.network.flat, 1.0) * (
            trainer.n_symbols / max(n_tokens, 1)
        )
        yield to_sparse_entries(np.rint(weighted_params / WEIGHT_UNIT).astype(np.int64))

    weight_entries = encoded_docs.select("symbols").mapInArrow(
        train_partition, "position bigint, value bigint"
    )
    sums = sum_sparse_entries(weight_entries, len(network.flat) + 1)
    return network.with_weights(sums[:-1] / sums[-1]) if sums[-1] else network


def _score_documents(encoded_docs: DataFrame, model: LanguageModel) -> DataFrame:
    network = model.network

    def log10_probability(symbols: pa.Array) -> pa.Array:
        return pa.array(
            log_likelihoods(network, *unpack_segments(symbols, SYMBOL_DTYPE))
            / np.log(10)
        )

    scored = encoded_docs.withColumn(
        "score",
        F.arrow_udf(log10_probability, "double")("symbols") + F.col("rare_score"),
    )
    return scored.selectExpr(
        "doc_id",
        "NOT trains AS held_out",
        "n_tokens",
        "n_known",
        f"{model.counts.n_tokens}L AS train_tokens",
        "base_score",
        "score",
        "pow(10, -score / n_tokens) AS perplexity",
    )
