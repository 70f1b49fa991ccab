"""Jobs that train, save and load the production model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions.labels import strict_label
from coppice.functions.metrics import SCORERS, confusion_total
from coppice.learning.boosters import NewtonBoosting
from coppice.learning.model import Model
from coppice.learning.validation import evaluate
from coppice.plans.datasets import (
    TEXT_INPUTS,
    load_distinct_prospects,
    full_design,
    holdout_design,
    load_labelled_census,
)
from coppice.runtime import run_concurrently, resolve_output_dir
from coppice.sources.files import write_tables
from coppice.sources.tables import (
    NEGATIVE_TARGET,
    POSITIVE_TARGET,
    SCHEMAS,
    read_validated_table,
    table_path,
)

PRODUCTION_BOOSTER = NewtonBoosting(
    n_estimators=100, learning_rate=0.3, max_depth=10, gamma=5, subsample=0.8
)


def train_final_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the production booster, save it with its encoding, and return its holdout metrics.

    Writes ``model``, ``metrics`` and ``dropped_targets``, which counts the rows dropped for an invalid target.
    """
    resolved_dir = resolve_output_dir(spark, output_dir, "train_final_model")
    census = read_validated_table(
        spark, table_path(data_dir, "census"), SCHEMAS["census"], key="row_id"
    )
    census = census.withColumn(
        "label", strict_label(F.col("target"), POSITIVE_TARGET, NEGATIVE_TARGET)
    )
    design = holdout_design(census.dropna(subset="label"), TEXT_INPUTS)
    model = Model.train(design, PRODUCTION_BOOSTER)
    metrics = evaluate(design, model.fitted, ["test"]).select(
        F.lit(design.side("train").count()).cast("bigint").alias("n_train"),
        confusion_total().alias("n_test"),
        "tp",
        "fp",
        "fn",
        "tn",
        *SCORERS,
    )
    dropped_counts = census.filter(F.col("label").isNull()).groupBy("target").count()
    reports, _ = run_concurrently(
        spark,
        [
            lambda: write_tables(
                resolved_dir, metrics=metrics, dropped_targets=dropped_counts
            ),
            lambda: model.save(f"{resolved_dir}/model"),
        ],
    )
    return reports["metrics"]


def model_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the production booster on all labelled rows, save and reload it, and score the prospects with both models."""
    path = f"{resolve_output_dir(spark, output_dir, 'model_roundtrip')}/model"
    model = Model.train(
        full_design(load_labelled_census(spark, data_dir), TEXT_INPUTS),
        PRODUCTION_BOOSTER,
    )
    model.save(path)
    records = load_distinct_prospects(spark, data_dir)
    scored = model.transform(records).withColumnRenamed(
        "probability", "probability_fitted"
    )
    rescored = (
        Model.load(path)
        .transform(scored)
        .withColumnRenamed("probability", "probability_loaded")
    )
    return rescored.select(
        "record_id",
        "person_id",
        "probability_fitted",
        "probability_loaded",
        "prediction",
    )
