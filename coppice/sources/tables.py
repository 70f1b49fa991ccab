"""Input tables and their declared schemas. Each is stored in the data directory as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coppice.functions.trial_scores import MEAN_SCORES, TEST_STDS

# Person-level feature columns, in table order.
FEATURE_TYPES = {
    "age": "bigint",
    "workclass": "string",
    "fnlwgt": "bigint",
    "education": "string",
    "education_num": "bigint",
    "marital_status": "string",
    "occupation": "string",
    "relationship": "string",
    "race": "string",
    "sex": "string",
    "capital_gain": "bigint",
    "capital_loss": "bigint",
    "hours_per_week": "bigint",
    "native_country": "string",
}
FEATURES = tuple(FEATURE_TYPES)
TEXT_FEATURES = tuple(
    name for name, dtype in FEATURE_TYPES.items() if dtype == "string"
)
NUMBER_FEATURES = tuple(
    name for name, dtype in FEATURE_TYPES.items() if dtype != "string"
)

# The two valid values of the census target column.
POSITIVE_TARGET = ">50K"
NEGATIVE_TARGET = "<=50K"

_FEATURES_DDL = ", ".join(f"{name} {dtype}" for name, dtype in FEATURE_TYPES.items())
_MEAN_SCORES_DDL = ", ".join(f"{name} double" for name in MEAN_SCORES)
_TEST_SPREADS_DDL = ", ".join(f"{name} double" for name in TEST_STDS)
_NODE_DDL = """struct<feature: string, threshold: double, left_levels: array<string>, missing_left: boolean,
    left_node: int, right_node: int, leaf_value: double>"""

SCHEMAS = {
    "census": f"row_id bigint, {_FEATURES_DDL}, target string",
    "prospects": f"record_id bigint, person_id bigint, {_FEATURES_DDL}, recorded_at timestamp_ntz",
    "points": "point_id bigint, x double, y double, color string, label string, batch int",
    "cv_predictions": """eval_id bigint, model string, fold int, side string, row_id bigint,
        probability double, prediction int, scored_at timestamp_ntz""",
    "experiments": """experiment_id bigint, experiment_name string, search_kind string, random_state int,
        cv_folds int, trial_budget int, output_dir string, results_dir string, parent_id bigint,
        started_at timestamp_ntz""",
    "search_spaces": """experiment_id bigint, model string, param string, param_type string,
        low double, high double, step double, choices array<string>""",
    "trials": f"""trial_id bigint, experiment_id bigint, model string, params string, {_MEAN_SCORES_DDL},
        status string, error string, finished_at timestamp_ntz""",
    "grid_results": f"""trial_id bigint, experiment_id bigint, model string, params string,
        {_MEAN_SCORES_DDL}, {_TEST_SPREADS_DDL}""",
    "fold_scores": """trial_id bigint, experiment_id bigint, model string, fold int, attempt int,
        side string, metric string, score double, logged_at timestamp_ntz""",
    "result_files": "file_id bigint, run_name string, saved_at timestamp_ntz, csv_text string",
    "saved_models": f"""model_id bigint, model string, task string, combiner string, base_score double,
        members array<struct<weight: double, nodes: array<{_NODE_DDL}>>>""",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_validated_table(
    spark: SparkSession, path: str, schema: str, key: str
) -> DataFrame:
    """Read a Parquet table, validating that it has every declared column and a unique, non-null ``key``.

    With an explicit schema, Spark reads a missing column as nulls, so a model would silently train on empty data.
    """
    file_columns = set(spark.read.parquet(path).columns)
    missing_columns = [
        name for name in StructType.fromDDL(schema).names if name not in file_columns
    ]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    df = spark.read.schema(schema).parquet(path)
    violation = (
        df.groupBy(key)
        .count()
        .filter(F.col(key).isNull() | (F.col("count") > 1))
        .first()
    )
    if violation is not None:
        raise ValueError(
            f"{key} must be unique and not null, but {violation[1]} rows have {violation[0]}"
        )
    return df
