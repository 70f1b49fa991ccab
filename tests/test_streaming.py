import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from coppice.sources.keyed_table import KeyedTable
from coppice.sources.tables import SCHEMAS, table_path
from coppice.streaming import jobs
from tests.support import assert_matches_sql

STREAMS = {
    "prospects": jobs.stream_score_prospects,
    "trials": jobs.stream_best_trial,
    "cv_predictions": jobs.stream_prediction_metrics,
    "fold_scores": jobs.stream_fold_summary,
}


@pytest.mark.parametrize("source", STREAMS)
def test_result_is_unaffected_by_late_files_and_crash_recovery(
    spark, small_data, tmp_path, monkeypatch, source
):
    job = STREAMS[source]
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    source_dir = data_dir / f"{source}.parquet"
    source_dir.mkdir(parents=True)
    for name in SCHEMAS.keys() - {source}:
        (data_dir / f"{name}.parquet").symlink_to(table_path(small_data, name))
    source_table = pq.read_table(table_path(small_data, source))
    row_indices_by_file = np.array_split(
        np.random.default_rng(0).permutation(len(source_table)), 4
    )

    def write_source_files(*file_indices):
        for file_index in file_indices:
            pq.write_table(
                source_table.take(row_indices_by_file[file_index]),
                source_dir / f"{file_index}.parquet",
            )

    original_upsert = KeyedTable.upsert

    def upsert_then_crash(table, updates_df, version):
        original_upsert(table, updates_df, version)
        if version == 1:
            raise RuntimeError("crashed before the batch was committed")

    write_source_files(0, 1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_then_crash)
        job(spark, str(data_dir), output_dir, n_batches=2)
    write_source_files(2, 3)
    assert_matches_sql(
        job(spark, str(data_dir), output_dir, n_batches=1), job, small_data
    )
    assert_matches_sql(job(spark, str(data_dir), output_dir), job, small_data)


def test_single_file_source_can_grow_between_runs_but_not_shrink(
    spark, small_data, tmp_path
):
    trials = pq.read_table(table_path(small_data, "trials"))
    output_dir = tmp_path / "output"

    def run_stream(source_table):
        pq.write_table(source_table, tmp_path / "trials.parquet")
        return jobs.stream_best_trial(
            spark, str(tmp_path), str(output_dir), n_batches=1
        )

    assert sum(row.n_trials for row in run_stream(trials[:100]).collect()) == 100
    assert_matches_sql(run_stream(trials), jobs.stream_best_trial, small_data)
    assert (
        "RocksDB"
        in (output_dir / "scoreboard" / "checkpoint" / "offsets" / "0").read_text()
    )
    with pytest.raises(ValueError, match="lost rows"):
        run_stream(trials[1:])


def test_micro_batches_respect_byte_limit(spark, small_data, tmp_path, limits):
    trials = pq.read_table(table_path(small_data, "trials"))
    source_dir = tmp_path / "trials.parquet"
    source_dir.mkdir()
    for file_index in range(3):
        pq.write_table(
            trials[file_index * 20 :][:20], source_dir / f"{file_index}.parquet"
        )
    with limits(batchBytes=1000):
        jobs.stream_best_trial(
            spark, str(tmp_path), str(tmp_path / "output"), n_batches=1
        )
    assert len(list(tmp_path.glob("output/scoreboard/rows/*"))) == 3
