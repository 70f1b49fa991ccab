"""Score columns of the trial table, and criteria for filtering and ranking trials."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.functions.columns import nan_to_null

METRICS = ("accuracy", "precision", "recall", "f1")
TEST_MEANS = tuple(f"mean_test_{metric}" for metric in METRICS)
TRAIN_MEANS = tuple(f"mean_train_{metric}" for metric in METRICS)
TEST_STDS = tuple(f"std_test_{metric}" for metric in METRICS)
MEAN_SCORES = (*TEST_MEANS, *TRAIN_MEANS)

OBJECTIVE = "mean_test_f1"

# A study is the hyperparameter search for one model family within one experiment.
STUDY_KEYS = ("experiment_id", "model")

# Maximum amount by which train F1 may exceed test F1 before a trial is flagged as overfit.
MAX_OVERFIT = 0.05

# For means computed by this package, the gap must exceed the threshold by more than floating-point error.
ROUNDING_MARGIN = 1e-9


def with_overfit(
    trials_df: DataFrame, threshold: float = MAX_OVERFIT, margin: float = 0.0
) -> DataFrame:
    """Replace NaN scores with null, then add ``overfit`` (train F1 minus test F1) and a non-null ``overfit_flg``."""
    score_cols = [
        name for name in (*MEAN_SCORES, *TEST_STDS) if name in trials_df.columns
    ]
    f1_gap = F.col("mean_train_f1") - F.col("mean_test_f1")
    return trials_df.withColumns(
        {name: nan_to_null(name) for name in score_cols}
    ).withColumns(
        {
            "overfit": f1_gap,
            "overfit_flg": F.coalesce(f1_gap - threshold > margin, F.lit(False)),
        }
    )


@dataclass(frozen=True)
class TrialCriteria:
    """Criteria for filtering trials, and the overfitting penalty used to rank them."""

    max_overfit: float = MAX_OVERFIT
    min_precision: float | None = 0.78
    excluded_models: tuple[str, ...] = ("RandomForest",)
    overfit_penalty: float = 0.3

    def passes(self) -> Column:
        """Return the filter predicate. Both thresholds are exclusive, and a null score fails the filter."""
        predicate = F.col("overfit") < self.max_overfit
        if self.min_precision is not None:
            predicate &= F.col("mean_test_precision") > self.min_precision
        if self.excluded_models:
            predicate &= ~F.col("model").isin(*self.excluded_models)
        return predicate

    def robust_f1(self) -> Column:
        return F.col("mean_test_f1") - self.overfit_penalty * F.col("overfit")


SELECTION_CRITERIA = TrialCriteria()

# Hyperparameter analysis includes low-precision trials but penalizes overfitting more heavily.
ANALYSIS_CRITERIA = TrialCriteria(
    min_precision=None, excluded_models=(), overfit_penalty=0.5
)
