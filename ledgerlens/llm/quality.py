"""Text quality classifier using regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over text statistics that need no word lists, and so apply to any
space-delimited language. High-quality text clusters tightly while low-quality text is widely dispersed, so a
linear decision boundary could not separate them.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, col

from ledgerlens.functions.arrays import Batches, list_array_to_matrix
from ledgerlens.llm.corpus import make_text_udf
from ledgerlens.llm.ragged import Ragged
from ledgerlens.llm.words import Words
from ledgerlens.operators.joins import join_lookup
from ledgerlens.sources.files import JsonPersistenceMixin
from ledgerlens.workspace import checkpoint

# Character classes, each measured as a fraction of the text's bytes.
CHARACTER_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "punctuation": b".,;:'\"()-",
    "symbols": b"!#$%&*+/<=>?@[\\]^_`{|}~",
}
STATISTICS = (
    *CHARACTER_CLASSES,
    "short_words",
    "doubled_words",
    "commonest_word",
    "repeated_words",
    "repeated_trigrams",
    "word_length",
    "words",
)
PRIOR_WORDS = 100

_NUM_TERMS = len(STATISTICS) + 2
_MIN_VARIANCE = 1e-6


def text_statistics(text: Column | str) -> Column:
    """Compute the `STATISTICS` of a whole text as an array.

    Fractions use the arcsine square root transform and sizes use log1p. All values are finite, and are 0 for
    a null or empty text.
    """
    return make_text_udf(_compute_statistics_arrays, "array<double>")(text)


@dataclass(frozen=True)
class QualityModel(JsonPersistenceMixin):
    """QDA parameters for labels 0 and 1: the log prior, feature mean and Cholesky factor of the covariance.

    Features are the deviations of the statistics from those of a `typical` high-quality text. They are mostly
    noise for short texts, so they are damped by sqrt(words / (words + `PRIOR_WORDS`)).
    """

    typical: list[float]
    log_priors: list[float]
    means: list[list[float]]
    factors: list[list[list[float]]]

    @classmethod
    def fit(
        cls,
        doc_stats: DataFrame,
        labels: DataFrame,
        pooling: float = 0.1,
        shrinkage: float = 0.1,
    ) -> Self:
        """Fit on every row of `doc_stats` (`doc_id`, `statistics`) that has a `quality` of 0 or 1 in `labels`.

        Each class covariance is shrunk towards the pooled covariance by `pooling`, then towards its own diagonal
        by `shrinkage`. Duplicate labels count once; null ids and conflicting labels are dropped. Unless both
        classes are present, every text gets the same score: the smoothed fraction of label 1, or 0.5 without
        any labels.
        """
        valid_labels = labels.filter(
            col("doc_id").isNotNull() & col("quality").isin(0, 1)
        )
        deduplicated_labels = (
            valid_labels.groupBy("doc_id")
            .agg(avg("quality").alias("label"))
            .filter("label IN (0, 1)")
        )
        # Checkpoint because computing and summing statistics in one stage would keep two Python workers per core alive.
        examples = join_lookup(
            checkpoint(doc_stats).select("doc_id", "statistics"),
            deduplicated_labels,
            ["doc_id"],
        ).drop("doc_id")
        partial_sums = examples.mapInArrow(
            _compute_moment_sums, "cell long, total double"
        )
        sums = np.zeros((2, _NUM_TERMS, _NUM_TERMS))
        for flat_index, total in partial_sums.groupBy("cell").sum("total").collect():
            sums.flat[flat_index] = total

        counts = sums[:, 0, 0]
        identity = np.eye(len(STATISTICS))
        typical = sums[1, 1, 2:-1] / (sums[1, 1, 1] or 1)
        log_priors = np.log((counts + 1) / (counts.sum() + 2)).tolist()
        if not counts.all():
            return cls(
                typical.tolist(),
                log_priors,
                [[0.0] * len(STATISTICS)] * 2,
                [identity.tolist()] * 2,
            )
        feature_map = _build_feature_map(typical)
        moments = sums / counts[:, None, None]
        means = moments[:, 0] @ feature_map
        class_cov = (
            feature_map.T @ moments @ feature_map
            - means[:, :, None] * means[:, None, :]
        )
        blended_cov = (1 - pooling) * class_cov + pooling * np.average(
            class_cov, axis=0, weights=counts
        )
        regularised_cov = (1 - shrinkage) * blended_cov + (
            shrinkage * blended_cov + _MIN_VARIANCE
        ) * identity
        return cls(
            typical.tolist(),
            log_priors,
            means.tolist(),
            np.linalg.cholesky(regularised_cov).tolist(),
        )

    def score(self, statistics: Column | str) -> Column:
        """Return the probability of label 1 for an array from `text_statistics`."""
        factors = np.array(self.factors)
        feature_map = _build_feature_map(np.array(self.typical))
        constants = np.array(self.log_priors) - np.log(
            np.diagonal(factors, axis1=1, axis2=2)
        ).sum(axis=1)
        class_params = list(
            zip(constants, np.array(self.means), np.linalg.inv(factors), strict=True)
        )

        def quality_score(rows: pa.Array) -> pa.Array:
            features = _terms(rows) @ feature_map
            log_joint_bad, log_joint_good = (
                constant
                - np.square((features - mean) @ whitening_matrix.T).sum(axis=1) / 2
                for constant, mean, whitening_matrix in class_params
            )
            return pa.array(np.exp(-np.logaddexp(0, log_joint_bad - log_joint_good)))

        return arrow_udf(quality_score, "double")(statistics)


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `statistics` for every row, including duplicates and rows with nulls."""
    return docs.select("doc_id", text_statistics("text").alias("statistics"))


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows, unchanged, whose text scores at least `threshold`. Requires no shuffle."""
    return docs.filter(model.score(text_statistics("text")) >= threshold)


def _terms(rows: pa.Array) -> np.ndarray:
    """Build the design matrix: intercept, damping factor, damped statistics and log word count.

    The features are linear in these terms, so the model can be fitted in a single pass.
    """
    statistics = list_array_to_matrix(rows, len(STATISTICS))
    word_counts = np.expm1(statistics[:, -1:])
    damping = np.sqrt(word_counts / (word_counts + PRIOR_WORDS))
    return np.hstack(
        [
            np.ones_like(word_counts),
            damping,
            damping * statistics[:, :-1],
            statistics[:, -1:],
        ]
    )


def _build_feature_map(typical: np.ndarray) -> np.ndarray:
    return np.vstack(
        [np.zeros(len(STATISTICS)), np.append(-typical, 0), np.eye(len(STATISTICS))]
    )


def _compute_moment_sums(batches: Batches) -> Batches:
    """Yield one partition's per-class Gram matrices of the terms, as the flat index and value of each non-zero cell."""
    sums = np.zeros((2, _NUM_TERMS, _NUM_TERMS))
    for batch in batches:
        terms = _terms(batch["statistics"])
        for label in (0, 1):
            class_terms = terms[batch["label"].to_numpy() == label]
            sums[label] += class_terms.T @ class_terms
    yield pa.record_batch({"cell": np.flatnonzero(sums), "total": sums[sums != 0]})


def _compute_statistics_arrays(texts: pa.Array) -> pa.Array:
    text_bytes = Ragged.of_bytes(texts)
    words = Words.of(texts)
    codes, trigrams = words.codes, words.shingles(3)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[codes.values]
    sorted_codes = codes.sorted()
    is_run_start = sorted_codes.run_starts()
    frequencies = sorted_codes.where(is_run_start).with_values(
        np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))
    )

    def count_per_row(rows: Ragged, mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), rows.offsets))

    def arcsine_fraction(counts: np.ndarray, rows: Ragged) -> np.ndarray:
        return np.arcsin(np.sqrt(counts / np.maximum(rows.sizes, 1)))

    stats_by_name = {
        char_class: arcsine_fraction(
            count_per_row(text_bytes, _byte_membership_mask(text_bytes.values, chars)),
            text_bytes,
        )
        for char_class, chars in CHARACTER_CLASSES.items()
    } | {
        "short_words": arcsine_fraction(count_per_row(codes, word_lengths <= 3), codes),
        "doubled_words": arcsine_fraction(
            count_per_row(codes, ~codes.run_starts()), codes
        ),
        "commonest_word": arcsine_fraction(
            np.maximum(frequencies.reduce(np.maximum) - 1, 0), codes
        ),
        "repeated_words": arcsine_fraction(codes.sizes - frequencies.sizes, codes),
        "repeated_trigrams": arcsine_fraction(
            trigrams.sizes - trigrams.distinct().sizes, trigrams
        ),
        "word_length": np.log1p(
            codes.with_values(word_lengths).reduce(np.add) / np.maximum(codes.sizes, 1)
        ),
        "words": np.log1p(codes.sizes),
    }
    flat_values = np.column_stack([stats_by_name[name] for name in STATISTICS]).ravel()
    return Ragged(flat_values, np.arange(len(texts) + 1) * len(STATISTICS)).as_lists()


def _byte_membership_mask(text_bytes: np.ndarray, chars: bytes) -> np.ndarray:
    return np.frombuffer(
        text_bytes.tobytes().translate(bytes(byte in chars for byte in range(256))),
        bool,
    )
