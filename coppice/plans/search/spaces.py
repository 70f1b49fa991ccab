"""Jobs that validate, expand, sample and refine the configured hyperparameter search spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions.trial_scores import STUDY_KEYS
from coppice.plans.datasets import load_adaptive_trials, read_run_table
from coppice.runtime import resolve_output_dir
from coppice.sources.files import write_table
from coppice.tuning import spaces
from coppice.tuning.proposals import propose


def _load_search_spaces(
    spark: SparkSession, data_dir: str, search_kind: str
) -> DataFrame:
    experiments = read_run_table(spark, data_dir, "experiments").filter(
        F.col("search_kind") == search_kind
    )
    seeds = experiments.select("experiment_id", "random_state")
    return read_run_table(spark, data_dir, "search_spaces").join(seeds, "experiment_id")


def validate_search_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation errors for each parameter range, before cluster time is spent on it."""
    return spaces.validate(read_run_table(spark, data_dir, "search_spaces"))


def param_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand every configured grid into numbered candidates, with one row per candidate and parameter."""
    return spaces.expand_grids(_load_search_spaces(spark, data_dir, "grid"))


def sample_space(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_draws: int = 35
) -> DataFrame:
    """Draw reproducible random samples from every adaptive search space. Writes invalid ranges to ``skipped``."""
    param_ranges = _load_search_spaces(spark, data_dir, "adaptive")
    invalid_ranges = param_ranges.select(
        *STUDY_KEYS, "param", spaces.problem().alias("problem")
    ).dropna(subset="problem")
    write_table(
        invalid_ranges,
        f"{resolve_output_dir(spark, output_dir, 'sample_space')}/skipped",
    )
    return spaces.sample(param_ranges, n_draws)


def propose_trials(
    spark: SparkSession, data_dir: str, n_proposals: int = 5
) -> DataFrame:
    """Propose the next candidates for every adaptive study by sampling near its best trials."""
    return propose(
        _load_search_spaces(spark, data_dir, "adaptive"),
        load_adaptive_trials(spark, data_dir),
        n_proposals,
    )


def refine_search_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest numeric ranges for the next run that span each study's three most robust trials."""
    return spaces.refine(
        read_run_table(spark, data_dir, "search_spaces"),
        load_adaptive_trials(spark, data_dir),
    )


def audit_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trials that fall outside their search space, or whose scores duplicate those of an earlier trial."""
    return spaces.audit(
        load_adaptive_trials(spark, data_dir),
        read_run_table(spark, data_dir, "search_spaces"),
    )
