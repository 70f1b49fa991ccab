"""Tests for the report tables that jobs write in addition to their main result."""

import pandas as pd
import pyarrow.parquet as pq

from coppice.catalog import load_equivalent_sql
from coppice.plans.data.inspection import null_counts, prepare_labeled_table
from coppice.plans.trials import overfit, selection, storage
from coppice.sources.files import read_experiment_csv
from tests.support import assert_same_rows, run_sql


def assert_report_matches_sql(path, job, data_dir, where="true"):
    assert_same_rows(
        pq.read_table(path),
        run_sql(f"FROM ({load_equivalent_sql(job)}) WHERE {where}", data_dir),
    )


def test_prepare_labeled_table_is_idempotent_and_writes_report(
    spark, small_data, tmp_path
):
    for _ in range(2):
        prepare_labeled_table(spark, small_data, str(tmp_path))
    assert_report_matches_sql(
        tmp_path / "labeled_table", prepare_labeled_table, small_data
    )
    assert_report_matches_sql(tmp_path / "features", null_counts, small_data)


def test_model_selection_overwrites_output_and_is_readable_by_experiment(
    spark, small_data, medium_data, tmp_path
):
    selection.model_selection(spark, medium_data, str(tmp_path))
    selected_df = selection.model_selection(spark, small_data, str(tmp_path))
    stored_table = read_experiment_csv(
        spark, f"{tmp_path}/selected_models", selected_df.schema, 1
    ).toArrow()
    assert len(stored_table) > 0
    assert_same_rows(stored_table, selected_df.filter("experiment_id = 1").toArrow())
    assert_report_matches_sql(
        tmp_path / "shortlist", selection.top_k_per_family, small_data
    )


def test_overfit_analysis_writes_chart_data(spark, small_data, tmp_path):
    overfit.overfit_analysis(spark, small_data, str(tmp_path))
    assert_report_matches_sql(
        tmp_path / "trial_series", overfit.trial_series, small_data
    )
    assert_report_matches_sql(
        tmp_path / "tradeoff", overfit.overfit_tradeoff, small_data
    )


def test_every_imported_line_is_stored_or_quarantined(spark, medium_data, tmp_path):
    n_lines = storage.import_result_files(spark, medium_data, str(tmp_path)).count()
    trials, quarantine = (
        pd.read_parquet(tmp_path / name) for name in ("trials", "quarantine")
    )
    assert len(trials) + len(quarantine) == n_lines
    assert len(quarantine) > 0 and (quarantine.line != "").all()
