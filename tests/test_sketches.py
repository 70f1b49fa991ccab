import numpy as np
import pandas as pd

from coppice.operators.score_logs import get_latest_attempts
from coppice.plans.data.inspection import approx_profile
from coppice.plans.scoring.logs import approx_score_quartiles
from coppice.sources.tables import FEATURES, NUMBER_FEATURES, read_table, table_path


def assert_close_in_rank(row, values):
    assert (row.n, row.min, row.max) == (len(values), values.min(), values.max())
    for p, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
        assert np.sum(values < estimate) <= (p + 0.001) * len(values) + 1
        assert np.sum(values <= estimate) >= (p - 0.001) * len(values) - 1


def test_approx_profile_is_within_error_bounds(spark, medium_data):
    census = pd.read_parquet(table_path(medium_data, "census"))
    rows = approx_profile(spark, medium_data).collect()
    assert sorted(row.feature for row in rows) == sorted(FEATURES)
    for row in rows:
        values = census[row.feature].dropna()
        assert (row.n, row.n_missing) == (len(values), len(census) - len(values))
        assert abs(row.approx_unique - values.nunique()) <= 0.03 * values.nunique()
        if row.feature in NUMBER_FEATURES:
            assert_close_in_rank(row, values)
        else:
            assert row.min is row.median is row.max is None


def test_approx_score_quartiles_are_within_error_bounds(spark, medium_data):
    scores = (
        get_latest_attempts(read_table(spark, medium_data, "fold_scores"))
        .toPandas()
        .dropna()
    )
    groups = scores.groupby(["model", "side", "metric"]).score
    rows = approx_score_quartiles(spark, medium_data).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        assert_close_in_rank(row, groups.get_group((row.model, row.side, row.metric)))
