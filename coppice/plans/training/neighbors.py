"""Nearest neighbour jobs that match prospects to labelled census rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions.metrics import predicted_label
from coppice.learning.encoding import FeatureSpec
from coppice.learning.neighbors import NeighborIndex, mean_label
from coppice.plans.datasets import (
    ALL_INPUTS,
    TEXT_INPUTS,
    load_distinct_prospects,
    full_design,
    load_labelled_census,
)
from coppice.runtime import materialize

N_NEIGHBORS = 3


def _find_prospect_neighbors(
    spark: SparkSession, data_dir: str, inputs: FeatureSpec, slack: float
) -> DataFrame:
    design = full_design(load_labelled_census(spark, data_dir), inputs)
    queries = design.encoding.transform(
        load_distinct_prospects(spark, data_dir).withColumn("fold", F.lit(0))
    )
    return NeighborIndex.build(design, N_NEIGHBORS).search(materialize(queries), slack)


def knn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each prospect by majority vote of its three exact nearest neighbours among the labelled rows."""
    neighbors = F.col("neighbors")
    return _find_prospect_neighbors(spark, data_dir, ALL_INPUTS, slack=0.0).select(
        "record_id",
        *[
            F.get(neighbors, i)["row_id"].alias(f"neighbor_{i + 1}")
            for i in range(N_NEIGHBORS)
        ],
        F.sqrt(F.array_max(neighbors["squared_distance"])).alias("distance"),
        mean_label(neighbors).alias("probability"),
        F.coalesce(predicted_label(mean_label(neighbors)), F.lit(0)).alias(
            "prediction"
        ),
    )


def approx_neighbors(
    spark: SparkSession, data_dir: str, slack: float = 0.1
) -> DataFrame:
    """Find three approximate nearest neighbours per prospect among the labelled rows, using categorical features.

    ``slack`` bounds how much farther they may be than the exact nearest neighbours.
    """
    matches = _find_prospect_neighbors(spark, data_dir, TEXT_INPUTS, slack)
    return matches.select(
        "record_id", F.posexplode("neighbors").alias("i", "neighbor")
    ).select(
        "record_id",
        (F.col("i") + 1).alias("place"),
        "neighbor.row_id",
        F.sqrt("neighbor.squared_distance").alias("distance"),
        F.col("neighbor.label").cast("int").alias("label"),
    )
