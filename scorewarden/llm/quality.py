"""Quality selection by importance resampling (Xie et al., 2023).

Two generative models are fitted on hashed unigram and bigram counts: a target model on the documents labelled good,
and a raw model on the whole corpus. A document's importance weight is the ratio of its probabilities under the two.
Adding Gumbel noise to the log weights and keeping the top k samples k documents without replacement, in proportion to
their weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewarden.functions.expressions import double, is_true, aliased_columns
from scorewarden.llm.corpus import (
    DOCUMENT_KEY,
    TEXT,
    apply_text_kernel,
    sum_sparse_entries,
    expand_struct,
)
from scorewarden.llm.kernels.ngrams import ngram_buckets
from scorewarden.llm.kernels.text import (
    segment_sums,
    text_chunk_slices,
    to_sparse_entries,
)
from scorewarden.operators.quantiles import build_quantile_sketch, order_statistic
from scorewarden.session import materialize

# Log ratios are stored as integer multiples of this unit, so a text's weight is bit-identical in every pass.
LOG_RATIO_UNIT = 1e-6
# Pseudo-count of neutral n-grams added to a text's mean log ratio, which shrinks it towards 0 for very short texts.
NEUTRAL_NGRAMS = 16


@dataclass(frozen=True)
class ResamplingSettings:
    """Settings for importance resampling.

    Weights are normalised to a length of ``example_ngrams``, so that long and short texts are comparable.
    The target model is fitted on at most ``max_labels`` labelled ids, sampled by hash. The raw model, the weights
    and the selection cover all documents.
    """

    n_buckets: int = 1 << 14
    example_ngrams: int = 256
    max_labels: int = 200_000
    seed: int = 42


@dataclass(frozen=True)
class Resampling:
    """The result of ``resample``.

    ``decisions`` has one row per input row: ``doc_id``, ``n_ngrams``, ``log_weight``, ``priority`` (the log weight
    plus Gumbel noise) and ``selected``.
    """

    log_ratios: np.ndarray
    settings: ResamplingSettings
    least_priority: float = np.inf
    decisions: DataFrame | None = None

    def keep_selected(self, docs: DataFrame) -> DataFrame:
        """Return the selected documents with their original columns. Weights are recomputed to avoid shuffling text."""
        packed = docs.select(F.struct("*").alias("document"), "doc_id", "text")
        return self.weigh(packed).filter(self.is_selected).select("document.*")

    @property
    def is_selected(self) -> str:
        return is_true(f"priority >= {double(self.least_priority)}")

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Add ``n_ngrams``, ``log_weight`` and ``priority``; the last two are null for a text without tokens."""
        log_ratios = self.log_ratios
        scale = self.settings.example_ngrams * LOG_RATIO_UNIT

        def compute_weights(texts: pa.Array) -> pa.Array:
            buckets, offsets = ngram_buckets(texts, len(log_ratios))
            n = np.diff(offsets)
            log_weight = (
                scale
                * segment_sums(log_ratios[buckets], offsets)
                / (n + NEUTRAL_NGRAMS)
            )
            return pa.StructArray.from_arrays(
                [n, pa.array(log_weight, mask=n == 0)], ["n_ngrams", "log_weight"]
            )

        uniform = f"(shiftrightunsigned(xxhash64({self.settings.seed}, {DOCUMENT_KEY}), 12) + 0.5D) / pow(2, 52)"
        weighted = expand_struct(
            docs,
            apply_text_kernel(compute_weights, "n_ngrams bigint, log_weight double"),
        )
        return weighted.withColumn(
            "priority", F.expr(f"log_weight - ln(-ln({uniform}))")
        )


def resample(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    settings: ResamplingSettings = ResamplingSettings(),
) -> Resampling:
    """Sample ``k`` documents similar to those labelled good in ``labels`` (``doc_id``, ``quality`` 0 or 1).

    By default ``k`` is the number of documents above the weight threshold that best separates good from bad labels,
    so the sample size adapts to the share of low-quality documents. If either class is missing, no threshold applies.

    Null labels are ignored, and an id with conflicting labels counts as bad. A null or blank text has no weight and is
    never selected; other texts are scored without truncation. Duplicate rows count once towards ``k`` and share one
    decision, while ties between identical texts with different ids are broken by the noise. Empty input produces no
    decisions.
    """
    labels = _sample_labels(labels, settings)
    df = docs.select("doc_id", *aliased_columns(text=TEXT)).join(
        F.broadcast(labels), "doc_id", "left"
    )
    model = Resampling(_log_ratios(df, settings.n_buckets), settings)
    weighted = materialize(model.weigh(df).drop("text"))
    candidates = materialize(
        weighted.filter("priority IS NOT NULL")
        .select("log_weight", "priority")
        .distinct()
    )
    if k is None:
        k = candidates.filter(
            f"log_weight >= {double(_fit_weight_threshold(weighted))}"
        ).count()
    sketch = build_quantile_sketch(candidates, ["priority"])
    if min(k, sketch.n_rows) > 0:
        model = replace(
            model,
            least_priority=order_statistic(
                candidates, "priority", max(sketch.n_rows - k, 0), sketch
            ),
        )
    return replace(
        model,
        decisions=weighted.drop("good").select(
            "*", *aliased_columns(selected=model.is_selected)
        ),
    )


def _sample_labels(labels: DataFrame, settings: ResamplingSettings) -> DataFrame:
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        *aliased_columns(good="min(quality) = 1")
    )
    return materialize(
        doc_labels.orderBy(F.xxhash64(F.lit(settings.seed), "doc_id")).limit(
            settings.max_labels
        )
    )


def _log_ratios(df: DataFrame, n_buckets: int) -> np.ndarray:
    """Compute each bucket's target-to-corpus log probability ratio, counting n-grams for both models in one pass."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * n_buckets, np.int64)
        for batch in batches:
            shifts = n_buckets * batch["good"].fill_null(False).to_numpy(
                zero_copy_only=False
            )
            for chunk in text_chunk_slices(batch["text"]):
                buckets, offsets = ngram_buckets(batch["text"][chunk], n_buckets)
                counts += np.bincount(
                    buckets + np.repeat(shifts[chunk], np.diff(offsets)),
                    minlength=len(counts),
                )
        yield to_sparse_entries(counts)

    partial_counts = df.select("text", "good").mapInArrow(
        count_ngrams, "position bigint, value bigint"
    )
    non_target, target = sum_sparse_entries(partial_counts, 2 * n_buckets).reshape(
        2, -1
    )
    raw = non_target + target
    target_model, raw_model = (
        (n + 1) / (n + 1).sum() for n in (target if target.any() else raw, raw)
    )
    return np.rint(np.log(target_model / raw_model) / LOG_RATIO_UNIT).astype(np.int64)


def _fit_weight_threshold(weighted: DataFrame) -> float:
    """Return the lowest log-weight threshold that minimises misclassified labels, midway between adjacent bins."""
    labelled = weighted.filter("good IS NOT NULL AND log_weight IS NOT NULL").select(
        "good", "log_weight"
    )
    count_aggs = aliased_columns(good="count_if(good)", bad="count_if(NOT good)")
    histogram = (
        labelled.groupBy(*aliased_columns(step="rint(log_weight)"))
        .agg(*count_aggs)
        .toArrow()
        .sort_by("step")
    )
    bins, n_good, n_bad = (column.to_numpy() for column in histogram.columns)
    if not (n_good.any() and n_bad.any()):
        return -np.inf
    thresholds = np.concatenate([[-np.inf], (bins[:-1] + bins[1:]) / 2])
    return thresholds[np.argmin(np.concatenate([[0], np.cumsum(n_good - n_bad)[:-1]]))]
