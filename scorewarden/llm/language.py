"""Language identification with one interpolated Kneser-Ney character model per language.

The predicted language is the one whose model has the lowest cross-entropy, in bits per letter. The prediction is
accepted or rejected based on its *fit*: the relative reduction in cross-entropy from the language's unigram letter
entropy. Held-out labelled texts are used to calibrate the mapping from fit to probability, and the rejection
threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewarden.functions.expressions import aliased_columns
from scorewarden.kernels.arrays import (
    list_array_to_matrix,
    sigmoid,
    matrix_to_list_array,
)
from scorewarden.llm.corpus import TEXT, apply_text_kernel, expand_struct
from scorewarden.llm.kernels.kneser_ney import (
    CharacterModel,
    cross_entropies,
    estimate,
    extract_char_ngrams,
)
from scorewarden.llm.kernels.text import to_python_strings, text_chunk_slices
from scorewarden.session import (
    collect_bounded,
    create_local_df,
    materialize,
    parallelism,
)

UNDETERMINED = "und"
# Exceeds the number of language codes, so a column with more labels than this cannot be a language column.
MAX_LANGUAGES = 10_000
# Every nth sampled text is held out from training to calibrate rejection.
CALIBRATION_STRIDE = 5
# Prior mean (intercept, slope) and precision of the calibration curve.
PRIOR_CURVE = (0.0, 10.0)
PRIOR_PRECISION = 0.05
# About two standard deviations of a single letter's fit. Relaxes the rejection threshold for short texts.
FIT_NOISE = 1.0


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models, sorted by language name, and their calibration parameters."""

    languages: list[str]
    models: list[CharacterModel]
    order: int
    curve: tuple[float, float] = PRIOR_CURVE
    least_fit: float = 0.0

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score``, ``cross_entropy`` in bits per letter, and ``rejected``, without a shuffle.

        Results depend only on the full ``text``, so duplicate rows get identical results. ``score`` is the probability
        that the text is in ``lang_pred``; a text is rejected if it fits no trained language. Ties are broken by
        language name. If the text is null or has no letters, or no languages were trained, the row is labelled
        ``und`` and rejected, with a score of 0 and a null cross-entropy.
        """
        labels = np.array([*self.languages, UNDETERMINED])
        models = self.models
        order = self.order
        (intercept, slope), min_fit = self.curve, self.least_fit

        def predict_language(texts: pa.Array) -> pa.Array:
            best_idx, (score, min_entropy, fit) = np.full(len(texts), -1), np.zeros(
                (3, len(texts))
            )
            if models:
                entropies, lengths = cross_entropies(
                    models, to_python_strings(texts), order
                )
                best_idx = np.where(lengths > 0, entropies.argmin(axis=1), -1)
                min_entropy = entropies.min(axis=1)
                fit = (
                    1
                    - min_entropy
                    / np.array([model.letter_entropy for model in models])[best_idx]
                )
                likelihoods = np.exp2(
                    (min_entropy[:, None] - entropies) * lengths[:, None]
                )
                score = np.where(
                    best_idx < 0,
                    0,
                    sigmoid(intercept + slope * fit) / likelihoods.sum(axis=1),
                )
                fit += FIT_NOISE / np.sqrt(np.maximum(lengths, 1))
            fields = [
                labels[best_idx],
                score,
                pa.array(min_entropy, mask=best_idx < 0),
                (best_idx < 0) | (fit < min_fit),
            ]
            return pa.StructArray.from_arrays(
                fields, ["lang_pred", "score", "cross_entropy", "rejected"]
            )

        schema = (
            "lang_pred string, score double, cross_entropy double, rejected boolean"
        )
        return expand_struct(docs, apply_text_kernel(predict_language, schema))

    def keep_identified(self, docs: DataFrame) -> DataFrame:
        """Return the documents that ``identify`` accepts, with only their original columns."""
        packed = docs.select(F.struct("*").alias("document"), "text")
        return self.identify(packed).filter("NOT rejected").select("document.*")


def fit_language_identifier(
    labelled: DataFrame,
    order: int = 4,
    sample_rows: int = 8_000,
    sample_chars: int = 16_000_000,
    false_rejection_rate: float = 0.001,
) -> LanguageIdentifier:
    """Fit a language identifier on ``text`` and ``lang``, ignoring rows with no label or no letters.

    The classifier is fitted on a sample of deduplicated, untruncated texts, limited to ``sample_rows`` rows and
    ``sample_chars`` characters in total. Both limits are split evenly across labels. Empty input yields no languages.

    At inference, a text is rejected if its fit is more likely to come from an unknown language and also falls below
    the ``false_rejection_rate`` quantile of the labelled texts. This retains texts that quote other languages in
    corpora where that is common.
    """
    sample = _balanced_sample(labelled, sample_rows, sample_chars)
    counts = _count_ngrams(sample.filter("NOT calibrates"), order)
    languages = sorted(counts["lang"].unique().to_pylist())
    models = []
    for language in languages:
        lang_counts = counts.filter(pc.field("lang") == language)
        models.append(
            estimate(
                list_array_to_matrix(lang_counts["gram"].combine_chunks()).T.astype(
                    np.uint32
                ),
                lang_counts["n"].to_numpy(),
            )
        )
    identifier = LanguageIdentifier(languages, models, order)
    return (
        _calibrated(identifier, sample.filter("calibrates"), false_rejection_rate)
        if models
        else identifier
    )


def _balanced_sample(labelled: DataFrame, max_rows: int, max_chars: int) -> DataFrame:
    """Downsample each language by text hash to about twice its quota, then apply the exact row and character limits."""
    spark = labelled.sparkSession
    valid_docs = labelled.select(
        *aliased_columns(lang="string(lang)", text=TEXT)
    ).filter(r"lang IS NOT NULL AND text RLIKE '\\p{L}'")
    valid_docs = valid_docs.select(
        "*",
        *aliased_columns(draw="shiftrightunsigned(xxhash64(text), 11) / pow(2, 53)"),
    )
    totals = valid_docs.groupBy("lang").agg(
        *aliased_columns(n_texts="approx_count_distinct(draw)")
    )
    totals = collect_bounded(totals, MAX_LANGUAGES, "language labels")
    rows_per_lang, chars_per_lang = (
        limit // max(1, len(totals)) for limit in (max_rows, max_chars)
    )
    downsampled = valid_docs.join(
        F.broadcast(create_local_df(spark, totals, "lang string, n_texts bigint")),
        "lang",
    )
    downsampled = downsampled.filter(
        f"draw * n_texts < {2 * rows_per_lang} AND length(text) <= {chars_per_lang}"
    ).distinct()
    window = "OVER (PARTITION BY lang ORDER BY draw, text)"
    ranked = downsampled.select(
        "lang",
        "text",
        *aliased_columns(
            place=f"row_number() {window}", chars=f"sum(length(text)) {window}"
        ),
    )
    sample = ranked.filter(
        f"place <= {rows_per_lang} AND chars <= {chars_per_lang}"
    ).repartition(parallelism(spark), "place")
    return materialize(
        sample.select(
            "lang",
            "text",
            *aliased_columns(calibrates=f"place % {CALIBRATION_STRIDE} = 0"),
        )
    )


def _count_ngrams(sample: DataFrame, order: int) -> pa.Table:
    """Count n-grams (as code points) per language. The result size is bounded by the sample's character count."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for chunk in text_chunk_slices(texts):
                    ngrams = extract_char_ngrams(to_python_strings(texts[chunk]), order)
                    ngram_counts = np.bincount(ngrams.sequence)
                    code_points = matrix_to_list_array(
                        ngrams.distinct.T.astype(np.int32)
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(ngram_counts)),
                            "gram": code_points,
                            "n": ngram_counts,
                        }
                    )

    n_partitions = sample.sparkSession.sparkContext.defaultParallelism
    counts = sample.coalesce(n_partitions).mapInArrow(
        count_partition, "lang string, gram array<int>, n bigint"
    )
    return counts.groupBy("lang", "gram").agg(*aliased_columns(n="sum(n)")).toArrow()


def _calibrated(
    identifier: LanguageIdentifier, held_out: DataFrame, false_rejection_rate: float
) -> LanguageIdentifier:
    """Calibrate the identifier to separate a text's fit in its true language from that of an unknown language.

    Unknown languages are simulated with two negatives: the text scored by the other models only, and the reversed text.
    """
    languages = identifier.languages
    models = identifier.models
    order = identifier.order

    def compute_fit_scores(texts: pa.Array) -> pa.Array:
        forward_texts = to_python_strings(texts)
        unigram_entropies = np.array([model.letter_entropy for model in models])
        variants = (forward_texts, [text[::-1] for text in forward_texts])
        return matrix_to_list_array(
            np.hstack(
                [
                    1 - cross_entropies(models, variant, order)[0] / unigram_entropies
                    for variant in variants
                ]
            ).T
        )

    fit_table = (
        held_out.filter(F.col("lang").isin(languages))
        .select("lang", apply_text_kernel(compute_fit_scores, "array<double>"))
        .toArrow()
    )
    if not len(fit_table):
        return identifier
    forward_fits, reversed_fits = np.split(
        list_array_to_matrix(fit_table[1].combine_chunks()).T, 2, axis=1
    )
    is_true_lang = np.array(fit_table["lang"].to_pylist())[:, None] == np.array(
        languages
    )
    negatives = np.concatenate(
        [
            np.where(is_true_lang, -np.inf, forward_fits).max(axis=1),
            reversed_fits.max(axis=1),
        ]
    )
    intercept, slope = _fit_platt_scaling(
        np.sort(forward_fits[is_true_lang]), np.sort(negatives[np.isfinite(negatives)])
    )
    decision_boundary = -intercept / slope if slope > 0 else -np.inf
    quantile_threshold = np.quantile(
        forward_fits.max(axis=1), false_rejection_rate, method="lower"
    )
    return replace(
        identifier,
        curve=(intercept, slope),
        least_fit=float(min(decision_boundary, quantile_threshold)),
    )


def _fit_platt_scaling(
    positives: np.ndarray, negatives: np.ndarray, max_steps: int = 200
) -> tuple[float, float]:
    """Fit Platt scaling with damped Newton steps. Smoothed targets keep the slope finite for separable classes."""
    scores = np.concatenate([positives, negatives])
    features = np.stack([np.ones_like(scores), scores])
    targets = np.repeat(
        [1 - 1 / (len(positives) + 2), 1 / (len(negatives) + 2)],
        [len(positives), len(negatives)],
    )
    coefficients = np.zeros(2)
    for _ in range(max_steps):
        predicted = sigmoid(coefficients @ features)
        gradient = features @ (predicted - targets) + PRIOR_PRECISION * (
            coefficients - PRIOR_CURVE
        )
        step = np.linalg.solve(
            features * predicted * (1 - predicted) @ features.T
            + PRIOR_PRECISION * np.eye(2),
            gradient,
        )
        coefficients -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return float(coefficients[0]), float(coefficients[1])
