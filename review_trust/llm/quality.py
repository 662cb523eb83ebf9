"""A quality classifier trained on trusted documents and unlabelled web text, without negatives.

Low-quality text is not labelled, but a corpus is a mixture of positives (text like the trusted
documents) and negatives. Given the class prior, the risk on negatives can be estimated and
minimised.

The features measure how far a text's signals fall outside the reference range of trusted texts.
Documents with similar deviations are aggregated into a fixed number of cells, so the prior and
the risk cover the whole corpus while training scans it only once.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_trust.functions.columns import named
from review_trust.llm import pu_learning
from review_trust.llm.frames import make_block_udf, unique_column_name, utf8
from review_trust.llm.pu_learning import TrainingExamples, LogisticModel
from review_trust.llm.text_signals import SIGNALS, compute_text_signals
from review_trust.runtime.scratch import spill

_N_INPUTS = 2 * len(SIGNALS)
# A text's cell is given by its two largest deviations and their bins: under 200,000 cells in total.
_BIN_EDGES = np.array(
    [0, 0.05, 0.1, 0.2, 0.3, 0.4, 0.6, 0.8, 1, 1.3, 1.6, 2, 2.5, 3, 4]
)
# Sum deviations as fixed-point integers so that aggregation order cannot change the model.
_FIXED_POINT_SCALE = 1 << 16


@dataclass(frozen=True)
class ReferenceRange:
    """Per-signal lower and upper bounds that cover nearly all trusted texts."""

    low: np.ndarray
    high: np.ndarray

    def deviations(self, signals: np.ndarray) -> np.ndarray:
        """Return each signal's distance below and above the range, log-scaled to damp outliers."""
        distances = np.hstack([self.low - signals, signals - self.high]).clip(min=0)
        return np.log1p(distances / np.tile(self.high - self.low + 0.02, 2))


@dataclass(frozen=True)
class QualityClassifier:
    """A model and the estimated fraction of good documents (`prior`); unset without positives."""

    usual: ReferenceRange | None = None
    model: LogisticModel | None = None
    prior: float | None = None

    @classmethod
    def train(
        cls, documents: DataFrame, trusted: DataFrame, sample_rows: int = 50_000
    ) -> "QualityClassifier":
        """Train on the texts of `documents`, using the `doc_id` values in `trusted` as positives.

        All documents, trusted or not, form the unlabelled set. Only the reference range uses a
        sample: up to `sample_rows` positives, selected uniformly by hash. Texts without words are
        ignored, and null, duplicate or unmatched trusted ids have no effect.
        """
        return _fit_classifier(_extract_signals(documents, trusted), sample_rows)

    def score(self, documents: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a score from 0 to 1 that depends only on the row's full text.

        Null, empty and blank texts score 0. A classifier trained without positives scores all
        other texts 1. Does not trigger a shuffle.
        """
        spark = documents.sparkSession
        score_udf = make_block_udf(
            spark,
            lambda texts: self.scores(compute_text_signals(texts)).tolist(),
            "double",
        )
        return documents.withColumn(output_col, score_udf(utf8()))

    def keep(self, documents: DataFrame, min_score: float) -> DataFrame:
        """Return the rows that score at least `min_score`, unchanged."""
        score_col = unique_column_name(documents, "score")
        return (
            self.score(documents, score_col)
            .filter(F.col(score_col) >= min_score)
            .drop(score_col)
        )

    def scores(self, signals: np.ndarray) -> np.ndarray:
        """Score each row returned by `compute_text_signals`."""
        raw_scores = (
            self.model.scores(self.usual.deviations(signals)) if self.model else 1.0
        )
        return np.where(signals[:, 0] > 0, raw_scores, 0.0)


def compute_quality_scores(
    documents: DataFrame, trusted: DataFrame, sample_rows: int = 50_000
) -> DataFrame:
    """Return `doc_id` and `score` per row, like `train` then `score` but reading the texts once.

    Null ids and duplicate rows are scored normally. Empty input returns no rows.
    """
    signals_df = _extract_signals(documents, trusted)
    classifier = _fit_classifier(signals_df, sample_rows)

    def score_batch(signals: pa.Array) -> pa.Array:
        return pa.array(classifier.scores(_to_matrix(signals)))

    return signals_df.select(
        "doc_id", F.arrow_udf(score_batch, "double")("signals").alias("score")
    )


def _extract_signals(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    signals_udf = make_block_udf(
        documents.sparkSession,
        lambda texts: list(compute_text_signals(texts)),
        "array<float>",
    )
    trusted_ids = trusted.select("doc_id", F.lit(True).alias("is_trusted")).distinct()
    signals_df = documents.select("doc_id", signals_udf(utf8()).alias("signals"))
    return spill(
        signals_df.join(spill(trusted_ids), "doc_id", "left").fillna(
            False, ["is_trusted"]
        )
    )


def _fit_classifier(signals_df: DataFrame, sample_rows: int) -> QualityClassifier:
    non_empty = signals_df.filter("signals[0] > 0")
    sample = _sample_signals(non_empty.filter("is_trusted"), sample_rows)
    if not len(sample):
        return QualityClassifier()
    reference_range = ReferenceRange(*np.quantile(sample, [0.02, 0.98], axis=0))
    examples = _aggregate_into_cells(non_empty, reference_range)
    prior = pu_learning.estimate_prior(examples)
    return QualityClassifier(
        reference_range, pu_learning.fit_non_negative_risk(examples, prior), prior
    )


def _sample_signals(signals_df: DataFrame, sample_rows: int) -> np.ndarray:
    """Collect signals for the `sample_rows` lowest-hash rows, prefiltering to limit task output."""
    uniform = F.xxhash64("doc_id", "signals") / 2.0**64 + 0.5
    candidates = signals_df.filter(
        uniform * signals_df.count() <= 1.2 * sample_rows + 100
    )
    sample = candidates.orderBy(uniform).limit(sample_rows).select("signals")
    return _to_matrix(sample.toArrow()["signals"].combine_chunks())


def _aggregate_into_cells(
    signals_df: DataFrame, reference_range: ReferenceRange
) -> TrainingExamples:
    """Compute the mean deviations and document counts for each cell."""

    def assign_cells(signals: pa.Array) -> pa.Array:
        deviations = reference_range.deviations(_to_matrix(signals))
        columns = [
            _cells(deviations),
            *(deviations.T * _FIXED_POINT_SCALE).astype(np.int64),
        ]
        return pa.StructArray.from_arrays(columns, ["cell", *feature_cols])

    feature_cols = [f"input_{i}" for i in range(_N_INPUTS)]
    binned = F.arrow_udf(
        assign_cells, ", ".join(f"{name} long" for name in ["cell", *feature_cols])
    )("signals")
    rows = signals_df.select("is_trusted", binned.alias("placed")).select(
        "is_trusted", "placed.*"
    )
    counts = named(positives="count_if(is_trusted)", documents="count(*)")
    cells = (
        rows.groupBy("cell")
        .agg(*counts, *map(F.sum, feature_cols))
        .toArrow()
        .sort_by("cell")
    )
    _, n_positives, n_documents, *sums = (column.to_numpy() for column in cells.columns)
    return TrainingExamples(
        np.column_stack(sums) / (_FIXED_POINT_SCALE * n_documents[:, None]),
        n_positives,
        n_documents,
    )


def _cells(deviations: np.ndarray) -> np.ndarray:
    top_indices = np.argsort(deviations, axis=1, kind="stable")[:, -2:]
    bins = np.searchsorted(
        _BIN_EDGES, np.take_along_axis(deviations, top_indices, axis=1)
    )
    return (bins * _N_INPUTS + top_indices) @ [1, (len(_BIN_EDGES) + 1) * _N_INPUTS]


def _to_matrix(signals: pa.Array) -> np.ndarray:
    return signals.flatten().to_numpy().reshape(-1, len(SIGNALS))
