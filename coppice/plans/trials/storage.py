"""Import and export of trials between tables, CSV files and run stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions.columns import nan_to_null
from coppice.functions.params import with_param_entries
from coppice.functions.randomness import uniform
from coppice.functions.trial_scores import MEAN_SCORES, OBJECTIVE, STUDY_KEYS, TEST_STDS
from coppice.plans.datasets import load_adaptive_trials, load_grid_trials
from coppice.runtime import materialize, resolve_output_dir, ensure_min_partitions
from coppice.sources.files import read_csv, write_csv, write_table, write_tables
from coppice.sources.result_files import DATA_COLUMNS, ResultArchive, parse_result_files
from coppice.sources.run_store import RunStore
from coppice.sources.tables import read_table


def export_trial_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all trials with their overfit gap and flag as CSV, then read the export back and return it."""
    path = f"{resolve_output_dir(spark, output_dir, 'export_trial_results')}/trials_csv"
    columns = (
        "trial_id",
        *STUDY_KEYS,
        "params",
        *MEAN_SCORES,
        "overfit",
        "overfit_flg",
    )
    trials = load_adaptive_trials(spark, data_dir).select(*columns)
    write_csv(ensure_min_partitions(trials), path)
    return read_csv(spark, path, trials.schema)


def import_result_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the archived CSV files, writing valid lines to ``trials`` and invalid lines to ``quarantine``."""
    files = ensure_min_partitions(
        read_table(spark, data_dir, "result_files").select("file_id", "csv_text")
    )
    lines = materialize(parse_result_files(files))
    write_tables(
        resolve_output_dir(spark, output_dir, "import_result_files"),
        trials=lines.filter("valid").select("file_id", "line_no", *DATA_COLUMNS),
        quarantine=lines.filter("NOT valid").select("file_id", "line_no", "line"),
    )
    return lines.drop("line")


def merge_result_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Upsert the result files into the trial ``archive`` in batches, and return a summary of each run."""
    archive = ResultArchive(
        spark,
        f"{resolve_output_dir(spark, output_dir, 'merge_result_archive')}/archive",
    )
    files = read_table(spark, data_dir, "result_files")
    file_batch_id = F.floor(uniform("batch", 0, "file_id") * n_batches)
    for batch_id in range(n_batches):
        archive.merge(files.filter(file_batch_id == batch_id))
    aggregations = F.count("*").alias("n_trials"), F.max(OBJECTIVE).alias(
        "best_test_f1"
    )
    trial_stats = archive.trials().groupBy("run_name").agg(*aggregations)
    return (
        archive.runs()
        .drop("saved_at")
        .join(trial_stats, "run_name", "left")
        .fillna(0, "n_trials")
    )


def save_experiments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save every run by name and return a summary of the stored runs. Also writes ``runs_without_trials``."""
    output_path = resolve_output_dir(spark, output_dir, "save_experiments")
    store = RunStore(spark, f"{output_path}/store")
    store.save(
        *(
            read_table(spark, data_dir, name)
            for name in ("experiments", "search_spaces", "trials")
        )
    )
    runs = store.load()
    space_counts = runs.spaces.groupBy("run_name").agg(
        F.count("*").alias("n_space_rows")
    )
    trial_stats = runs.trials.groupBy("run_name").agg(
        F.count("*").alias("n_trials"),
        F.count_distinct("model").alias("n_studies"),
        F.max(nan_to_null(OBJECTIVE)).alias("best_test_f1"),
    )
    summary = materialize(
        runs.configurations.select("run_name", "experiment_id", "cv_folds")
        .join(space_counts, "run_name", "left")
        .join(trial_stats, "run_name", "left")
        .fillna(0, ["n_space_rows", "n_trials", "n_studies"])
    )
    write_table(
        summary.filter("n_trials = 0").select("run_name", "experiment_id"),
        f"{output_path}/runs_without_trials",
    )
    return summary


def union_trials(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the adaptive and grid trials and write them to ``trials``, with unprefixed parameter ``entries``."""
    adaptive = load_adaptive_trials(spark, data_dir).withColumn(
        "origin", F.lit("adaptive")
    )
    grid = load_grid_trials(spark, data_dir).withColumn("origin", F.lit("grid"))
    id_cols = ("origin", "trial_id", *STUDY_KEYS, "status")
    score_cols = (*MEAN_SCORES, *TEST_STDS, "overfit", "overfit_flg")
    combined = with_param_entries(
        adaptive.unionByName(grid, allowMissingColumns=True), strip_prefix=True
    )
    path = f"{resolve_output_dir(spark, output_dir, 'union_trials')}/trials"
    stored = write_table(combined.select(*id_cols, "entries", *score_cols), path)
    return stored.select(
        *id_cols,
        F.array_join(F.sort_array("entries.param"), ",").alias("param_names"),
        *score_cols,
    )
