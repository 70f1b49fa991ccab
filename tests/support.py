"""Synthetic data builders and assertion helpers shared across test modules."""

import os

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coppice.catalog import load_equivalent_sql
from coppice.learning.encoding import FeatureSpec
from coppice.sources.tables import SCHEMAS, table_path

PEOPLE_INPUTS = FeatureSpec(text=("job", "city"), numbers=("age", "hours"))


def make_people(n_rows, seed=0):
    """Generate synthetic people with nulls, repeated values, a rare category and a label based on all four features."""
    rng = np.random.default_rng(seed)
    people = pd.DataFrame(
        {
            "row_id": rng.permutation(n_rows) * 3 - 40,
            "job": rng.choice(["cook", "Cook", "nurse", "", None, "missing"], n_rows),
            "city": rng.choice(
                ["north", "south", "east", "é"], n_rows, p=[0.5, 0.3, 0.19, 0.01]
            ),
            "age": rng.integers(18, 60, n_rows).astype(float),
            "hours": np.where(
                rng.random(n_rows) < 0.1, np.nan, rng.integers(2, 12, n_rows) * 5.0
            ),
        }
    )
    margin = (
        (people.age - 42) / 6
        + 2.5 * people.job.isin(["nurse", ""])
        - 1.5 * (people.city == "south")
    )
    margin += 2 * people.hours.isna() - 1
    people["label"] = (rng.random(n_rows) < 1 / (1 + np.exp(-margin))).astype("int32")
    people["value"] = 100 + 10 * margin + rng.normal(0, 3, n_rows)
    return people


def frame(spark, rows):
    return spark.createDataFrame(pa.Table.from_pandas(rows, preserve_index=False))


def write_data(parent, base=None, **tables):
    """Write the given tables to a new data directory. Other tables are symlinked from ``base`` if set, else empty."""
    data_dir = parent / "data"
    data_dir.mkdir()
    for name, schema in SCHEMAS.items():
        if base and name not in tables:
            os.symlink(table_path(base, name), table_path(data_dir, name))
        else:
            table = pa.Table.from_pylist(
                tables.get(name, []), to_arrow_schema(StructType.fromDDL(schema))
            )
            pq.write_table(table, table_path(data_dir, name))
    return str(data_dir)


def collect_scores(scored_df):
    """Collect the ``scores`` column into a matrix, ordered by ``fold`` and ``row_id``."""
    return np.stack(
        scored_df.select("fold", "row_id", "scores")
        .toPandas()
        .sort_values(["fold", "row_id"])
        .scores
    )


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same column types and rows, ignoring order and floating-point error."""
    assert {f.name: f.type for f in actual.schema} == {
        f.name: f.type for f in expected.schema
    }
    assert len(actual) == len(expected)
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-10,
                atol=1e-10,
                err_msg=field.name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = table_path(data_dir, name)
            if os.path.exists(path):
                connection.read_parquet(
                    f"{path}/*.parquet" if os.path.isdir(path) else path
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result, job, data_dir):
    assert_same_rows(result.toArrow(), run_sql(load_equivalent_sql(job), data_dir))
