from pathlib import Path

import pandas as pd

from coppice.catalog import discover_jobs
from coppice.cli import main


def test_job_accepts_job_specific_options(spark, small_data, tmp_path):
    main(["leaderboard", small_data, "--k", "2", "--result", str(tmp_path / "result")])
    assert pd.read_parquet(tmp_path / "result").place.max() == 2


def test_reports_are_written_to_output_dir(spark, small_data, tmp_path):
    main(["prepare_labeled_table", small_data, "--output-dir", str(tmp_path)])
    assert {path.name for path in tmp_path.iterdir()} == {
        "labeled_table",
        "shape",
        "features",
        "classes",
    }


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []
