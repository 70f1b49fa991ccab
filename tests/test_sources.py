import itertools
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from coppice.runtime import create_small_dataframe
from coppice.sources.files import (
    read_csv,
    read_experiment_csv,
    write_csv,
    write_experiment_csv,
)
from coppice.sources.keyed_table import KeyedTable
from coppice.sources.result_files import ResultArchive, parse_result_files
from coppice.sources.run_store import RunStore
from coppice.sources.tables import SCHEMAS, read_validated_table


def make_df(spark, schema, *rows):
    column_names = [column.split()[0] for column in schema.split(",")]
    return create_small_dataframe(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def collect_sorted_tuples(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize(
    "schema, rows, complaint",
    [
        ("id bigint", [(1,)], "lacks the columns x"),
        ("id bigint, x string", [(1, "a"), (1, "b")], "2 rows have 1"),
        ("id bigint, x string", [(1, "a"), (None, "b")], "1 rows have None"),
    ],
)
def test_read_validated_table_rejects_missing_columns_and_invalid_keys(
    spark, tmp_path, schema, rows, complaint
):
    make_df(spark, schema, *rows).write.parquet(f"{tmp_path}/t")
    with pytest.raises(ValueError, match=complaint):
        read_validated_table(spark, f"{tmp_path}/t", "id bigint, x string", key="id")


def test_csv_round_trip_is_lossless_and_overwrites_previous_export(spark, tmp_path):
    texts = [
        'a,"b"',
        " padded\t",
        "l\nf",
        "cr\r\nlf",
        "c\rr",
        "end\r",
        "\n",
        '"',
        '""',
        "\\",
        '\\"',
    ]
    texts += ["#é\U0001f333", " ", "null", "\ufeffx", None]
    rows = [(i, text, 0.1 + i / 3e9, i % 2 == 0, text) for i, text in enumerate(texts)]
    df = make_df(
        spark, "i bigint, text string, number double, flag boolean, last string", *rows
    )
    for _ in range(2):
        write_csv(df, f"{tmp_path}/csv")
    assert collect_sorted_tuples(read_csv(spark, f"{tmp_path}/csv", df.schema)) == rows
    (content,) = (path.read_text() for path in tmp_path.glob("csv/*.csv"))
    assert (
        content.startswith("i,text,number,flag,last\n")
        and content.endswith(",False,\n")
        and ",True," in content
    )


def test_write_csv_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_read_experiment_csv_prunes_partitions(spark, tmp_path, capsys):
    df = spark.range(-20, 20).select(
        F.col("id").alias("experiment_id"), (F.col("id") * 2).alias("twice")
    )
    write_experiment_csv(df, f"{tmp_path}/csv")
    experiment_df = read_experiment_csv(spark, f"{tmp_path}/csv", df.schema, -3)
    assert collect_sorted_tuples(experiment_df) == [(-3, -6)]
    experiment_df.explain()
    assert "= 13" in capsys.readouterr().out.split("PartitionFilters")[1]


def test_keyed_table_returns_latest_rows_and_details_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], snapshot_every=2)
    assert not table.exists()
    for i, keys in enumerate(["ab", "b", "c", "a"]):
        updates_df = make_df(
            spark, "key string, value bigint", *[(key, i) for key in keys]
        )
        table.upsert(updates_df, notes=updates_df.filter("value != 3"))
    assert collect_sorted_tuples(table.read()) == [("a", 3), ("b", 1), ("c", 2)]
    assert collect_sorted_tuples(table.read_details("notes")) == [("b", 1), ("c", 2)]


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    old_df, new_df = (
        make_df(spark, "key string, value bigint", ("a", value)) for value in (1, 2)
    )
    table.upsert(old_df, notes=old_df)
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            new_df.withColumn("value", F.raise_error("stopped").cast("bigint")),
            notes=new_df,
        )
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(table.read_details("notes"))
        == [("a", 1)]
    )
    table.upsert(new_df, notes=new_df)
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(table.read_details("notes"))
        == [("a", 2)]
    )


def test_parse_result_files_maps_columns_by_name_and_flags_invalid_lines(spark):
    # Synthetic CSV with deliberately malformed lines.
    lines = [
        '1e-3,x,"a,""b""",True',
        "",
        "nan,,,",
        "NaN,,,",
        "1d,,,",
        "1,,,true",
        "1,,",
        "1,,,,",
        '1,,,"True',
    ]
    csv_text = "\r\n".join(
        ["overfit,extra,model,overfit_flg", *lines, f'2,,"{"y" * 300_000}",False']
    )
    parsed_df = parse_result_files(
        make_df(spark, "csv_text string", (csv_text,), (None,), ("",), ("model\n",))
    )
    assert collect_sorted_tuples(
        parsed_df.select(
            "line_no", "valid", "model", "overfit", "overfit_flg", "mean_test_f1"
        )
    ) == [
        (2, True, 'a,"b"', 0.001, True, None),
        (4, True, None, None, None, None),
        *[(line_no, False, None, None, None, None) for line_no in range(5, 11)],
        (11, True, "y" * 300_000, 2.0, False, None),
    ]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 1, 0)])
def test_archive_keeps_latest_file_regardless_of_merge_order(spark, tmp_path, order):
    early = datetime(2025, 1, 1)
    late = datetime(2025, 1, 2)
    batches = [
        [(9, "a", early, "model\nold"), (2, "b", early, "model\nold")],
        [(3, "a", late, "model\nnew\nnew"), (4, "b", early, "model\n")],
        [(5, "a", late, ""), (6, "c", early, "model\nonly")],
    ]
    for i in order:
        archive = ResultArchive(spark, str(tmp_path))
        archive.merge(make_df(spark, SCHEMAS["result_files"], *batches[i]))
    assert collect_sorted_tuples(archive.runs().select("run_name", "file_id")) == [
        ("a", 3),
        ("b", 4),
        ("c", 6),
    ]
    assert collect_sorted_tuples(archive.trials().select("run_name", "model")) == [
        ("a", "new"),
        ("a", "new"),
        ("c", "only"),
    ]


def test_saving_existing_run_name_overwrites_only_that_run(spark, tmp_path):
    store = RunStore(spark, str(tmp_path))
    experiment_ids = itertools.count()

    def save_runs(names, models):
        runs = [
            (next(experiment_ids), name, datetime(2025, 3, 9, 2, 5, 59))
            for name in names
        ]
        experiments_df = make_df(
            spark,
            "experiment_id bigint, experiment_name string, started_at timestamp_ntz",
            *runs,
        )
        models_df = experiments_df.select(
            "experiment_id", F.explode(F.lit(models)).alias("model")
        )
        store.save(experiments_df, models_df, models_df)

    save_runs(["../a=b", "../A=b", "", None], ["x", "y"])
    save_runs(["../a=b"], ["z"])
    assert collect_sorted_tuples(
        store.load("../a=b").trials.select("experiment_id", "model")
    ) == [(4, "z")]
    assert collect_sorted_tuples(
        store.load("../A=b", model="y").spaces.select("experiment_id", "model")
    ) == [(1, "y")]
    run_names = {row.run_name for row in store.load().configurations.collect()}
    assert run_names == {"../a=b", "../A=b", "", "experiment_2025-03-09_02-05"}
