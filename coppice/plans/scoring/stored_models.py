"""Batch inference and evaluation jobs for the stored tree models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions.columns import is_finite
from coppice.functions.metrics import accuracy, f1, predicted_label, score_predictions
from coppice.learning.permutation import permutation_importance
from coppice.learning.stored import DECISION_MARGIN, score_with_stored_models
from coppice.operators.sampling import probe_grid
from coppice.plans.datasets import (
    load_distinct_prospects,
    load_finite_points,
    load_labelled_census,
    load_stored_models,
)
from coppice.runtime import resolve_output_dir, ensure_min_partitions
from coppice.sources.files import write_table
from coppice.sources.tables import FEATURES, read_table, table_path

STAGE_SIZES = (1, 5, 10, 20, 50, 70, 100, 150, 200)
BOOSTING_RANGES = ((0, 1), (1, 2), (2, 5), (5, 10), (10, 20), (20, 50))


def batch_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every prospect with every stored classifier, and save the scores."""
    available_cols = spark.read.parquet(table_path(data_dir, "prospects")).columns
    features = [name for name in FEATURES if name in available_cols]
    records = load_distinct_prospects(spark, data_dir)
    models = load_stored_models(spark, data_dir, "classify")
    scores = score_with_stored_models(records, models, features).select(
        "model_id",
        "record_id",
        "person_id",
        F.col("score").alias("probability"),
        predicted_label(F.col("score"), DECISION_MARGIN).alias("prediction"),
    )
    return write_table(
        scores, f"{resolve_output_dir(spark, output_dir, 'batch_predict')}/scores"
    )


def batch_predict_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every point with every stored regressor, and compute the residual where ``y`` is finite."""
    points = ensure_min_partitions(
        read_table(spark, data_dir, "points").select("point_id", "x", "y")
    )
    residual = F.when(is_finite("y"), F.col("y") - F.col("score"))
    scored = score_with_stored_models(
        points, load_stored_models(spark, data_dir, "regress"), ["x"]
    )
    return scored.select(
        "model_id",
        "point_id",
        F.col("score").alias("prediction"),
        residual.alias("residual"),
    )


def member_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-tree and cumulative ensemble predictions of the stored regressors over a grid of ``x`` values."""
    grid_points = probe_grid(load_finite_points(spark, data_dir), "x")
    models = load_stored_models(spark, data_dir, "regress")
    return score_with_stored_models(
        grid_points, models, ["x"], lambda n: [(0, end + 1) for end in range(n)]
    ).select(
        "model_id",
        F.col("end_member").alias("member"),
        "probe",
        "x",
        F.col("last_value").alias("member_value"),
        F.col("score").alias("running_prediction"),
        (F.col("end_member") == F.col("n_members")).alias("is_last"),
    )


def range_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every point with the stored boosters, adding one range of boosting rounds at a time to the base score."""
    points = ensure_min_partitions(
        read_table(spark, data_dir, "points").select("point_id", "x")
    )
    boosters = load_stored_models(spark, data_dir, "regress").filter(
        F.col("combiner") == "sum"
    )
    return score_with_stored_models(
        points, boosters, ["x"], lambda _: BOOSTING_RANGES
    ).select(
        "model_id",
        "point_id",
        F.col("first_member").alias("first_round"),
        F.col("end_member").alias("end_round"),
        F.col("score").alias("prediction"),
    )


def staged_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy and F1 of the stored classifiers at increasing numbers of trees."""
    census = ensure_min_partitions(load_labelled_census(spark, data_dir))
    models = load_stored_models(spark, data_dir, "classify")
    scored = score_with_stored_models(
        census,
        models,
        FEATURES,
        lambda n: [(0, size) for size in STAGE_SIZES if size <= n],
    )
    predictions = scored.select(
        "model_id",
        F.col("end_member").alias("size"),
        "label",
        predicted_label(F.col("score"), DECISION_MARGIN).alias("prediction"),
    )
    # Placeholder rows (null label and prediction) affect no counts, but keep every stage in the output on empty input.
    stages = models.withColumn("size", F.explode(F.lit(list(STAGE_SIZES)))).filter(
        "size <= size(members)"
    )
    with_placeholders = predictions.unionByName(
        stages.select("model_id", "size"), allowMissingColumns=True
    )
    return score_predictions(
        with_placeholders, ["model_id", "size"], {"accuracy": accuracy, "f1": f1}
    )


def feature_importance(
    spark: SparkSession, data_dir: str, n_shuffles: int = 4
) -> DataFrame:
    """Compute permutation importance per stored classifier: the drop in F1 when a feature is permuted across all rows."""
    census = load_labelled_census(spark, data_dir)
    models = load_stored_models(spark, data_dir, "classify")
    return permutation_importance(census, models, FEATURES, n_shuffles)
