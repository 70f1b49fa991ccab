"""Reproducible splits and samples of the labelled table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.operators import sampling, splits
from coppice.plans.datasets import load_labelled_census
from coppice.runtime import ensure_min_partitions
from coppice.sources.tables import FEATURES, read_table


def stratified_split(
    spark: SparkSession, data_dir: str, test_share: float = 0.3, seed: int = 42
) -> DataFrame:
    """Randomly split the labelled rows into train and test sets with exact class proportions."""
    return splits.stratified_split(
        load_labelled_census(spark, data_dir).select("row_id", "label"),
        test_share,
        seed,
    )


def stratified_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled rows to stratified 3-fold and 5-fold splits, without shuffling."""
    rows = load_labelled_census(spark, data_dir).select("row_id", "label")
    return splits.stratified_folds(rows, {"fold_of_3": 3, "fold_of_5": 5})


def bootstrap_sample(
    spark: SparkSession,
    data_dir: str,
    n_members: int = 50,
    rate: float = 0.5,
    seed: int = 42,
) -> DataFrame:
    """Sample rows with replacement for each member of a bagging ensemble, with the draw count of each row."""
    row_ids = ensure_min_partitions(
        read_table(spark, data_dir, "census").select("row_id")
    )
    return sampling.bootstrap(row_ids, n_members, rate, seed)


def round_subsample(
    spark: SparkSession,
    data_dir: str,
    n_rounds: int = 10,
    share: float = 0.8,
    seed: int = 42,
) -> DataFrame:
    """Draw a new subsample of rows and ``isqrt(n_features)`` features for each boosting round."""
    row_ids = ensure_min_partitions(
        read_table(spark, data_dir, "census").select("row_id")
    )
    sampled = sampling.subsample(
        row_ids, n_rounds, share, FEATURES, math.isqrt(len(FEATURES)), seed
    )
    return sampled.withColumn("features", F.array_join("features", ","))
