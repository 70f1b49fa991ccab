import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from coppice.operators.ordered import (
    OrderedGroups,
    max_aggregate,
    min_aggregate,
    row_count,
    top_per_group,
    total,
)
from coppice.operators.skew import (
    bounded_cogroup,
    salt_hot_keys,
    salted_join,
    prepare_for_skew_join,
)
from tests.support import frame


@pytest.fixture(scope="module")
def skewed():
    """Return skewed data with about half of the rows in one group and a quarter in the null group."""
    rng = np.random.default_rng(0)
    groups = rng.choice(
        ["hot", None, *map(str, range(25))], 4000, p=[0.5, 0.25, *[0.01] * 25]
    )
    return pd.DataFrame(
        {
            "group": groups,
            "id": rng.permutation(4000),
            "value": rng.integers(0, 900, 4000) / 4,
        }
    )


@pytest.mark.parametrize("slice_rows", [200, 100_000])
def test_running_aggregates_match_pandas(spark, limits, skewed, slice_rows):
    df = frame(spark, skewed)
    with limits(sliceRows=slice_rows):
        annotated_df = OrderedGroups(df, ["group"], [-F.col("value"), "id"]).annotate(
            df,
            before={
                "position": row_count(),
                "sum": total("value"),
                "top_id": max_aggregate("id"),
            },
            overall={"size": row_count(), "first_id": min_aggregate("id")},
        )
    expected = skewed.sort_values(["value", "id"], ascending=[False, True])
    groups = expected.groupby("group", dropna=False)
    expected = expected.assign(
        position=groups.cumcount(),
        sum=groups.value.cumsum() - expected.value,
        top_id=groups.id.transform(lambda ids: ids.cummax().shift()),
        size=groups.id.transform("size"),
        first_id=groups.id.transform("min"),
    )
    sorted_pdfs = (
        pdf.sort_values("id", ignore_index=True)
        for pdf in (annotated_df.toPandas(), expected)
    )
    pd.testing.assert_frame_equal(*sorted_pdfs)


def test_hot_group_is_ranked_across_multiple_partitions(spark, limits, skewed):
    df = frame(spark, skewed)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        with limits(sliceRows=200):
            ranked_df = OrderedGroups(df, ["group"], ["id"]).annotate(
                df, before={"position": row_count()}
            )
        ranked_pdf = ranked_df.withColumn("task", F.spark_partition_id()).toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (
        ranked_pdf[ranked_pdf.group == "hot"].task.value_counts(normalize=True).max()
        < 0.35
    )


def test_top_per_group_applies_partial_limit_before_shuffle(spark, skewed, capsys):
    top_per_group(frame(spark, skewed), ["group"], ["id"], 3).explain()
    assert "Partial" in capsys.readouterr().out.split("Exchange")[1]


def test_salting_splits_only_hot_keys_and_preserves_join_result(spark, limits, skewed):
    df = frame(spark, skewed.dropna())
    counts_df = df.groupBy("group").count()
    rows_per_salt = (
        salt_hot_keys(df, counts_df, ["group"], 200)[0]
        .toPandas()
        .groupby(["group", "lane"])
        .size()
    )
    assert rows_per_salt.max() < 300 and len(rows_per_salt.drop("hot")) == 25
    with limits(sliceRows=200):
        assert sorted(salted_join(df, counts_df, ["group"]).collect()) == sorted(
            df.join(counts_df, "group").collect()
        )


def test_aqe_applies_skew_join_to_prepared_aggregate(spark, capsys):
    session = spark.newSession()
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "10k")
    df = session.range(100_000).withColumn(
        "key", F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(0)
    )
    joined_df = df.join(prepare_for_skew_join(df.groupBy("key").count()), "key")
    assert len(joined_df.toArrow()) == 100_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_bounded_cogroup_splits_hot_keys(spark, limits):
    left_df = spark.range(3000).withColumn(
        "task", F.greatest(F.col("id") % 10 - 6, F.lit(0))
    )
    right_df = spark.range(8).withColumn("task", F.col("id") % 4)

    def count_group_rows(left_table, right_table):
        return pa.table({"n_rows": [len(left_table)], "n_partners": [len(right_table)]})

    with limits(taskRows=400):
        group_sizes = bounded_cogroup(
            left_df, right_df, count_group_rows, "n_rows long, n_partners long", 4, 3000
        ).toPandas()
    assert (
        group_sizes.n_rows.sum() == 3000
        and group_sizes.n_rows.max() < 450
        and set(group_sizes.n_partners) == {2}
    )
