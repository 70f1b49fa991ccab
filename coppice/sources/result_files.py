"""Parsing and archiving of trial CSV files that are stored as text in a table. Headers vary between files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions.trial_scores import MEAN_SCORES
from coppice.operators.ordered import top_per_group
from coppice.runtime import materialize
from coppice.sources.keyed_table import KeyedTable

TEXT_COLUMNS = ("model", "params")
NUMBER_COLUMNS = (*MEAN_SCORES, "overfit")
FLAG_COLUMN = "overfit_flg"
DATA_COLUMNS = (*TEXT_COLUMNS, *NUMBER_COLUMNS, FLAG_COLUMN)

# Possessive quantifiers keep matching linear on very long lines.
_CSV_FIELD_PATTERN = r'((?:"[^"]*+"|[^,"]++)*+),'
_NUMBER_PATTERN = (
    r"\A(?:nan|[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+)\z"
)


def _parse_csv_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields. Empty fields become null."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return (
            F.when(field.isin("", '""'), None)
            .when(field.startswith('"'), unescaped)
            .otherwise(field)
        )

    return F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN)),
        unquote,
    )


def parse_result_files(files: DataFrame) -> DataFrame:
    """Parse each ``csv_text`` into one row per non-empty line after the header.

    Keeps the other input columns and adds ``line_no``, the raw ``line``, ``valid`` and the typed trial
    columns, resolved by name against each file's header. All trial columns are null for an invalid line.
    """
    passthrough_cols = [name for name in files.columns if name != "csv_text"]
    with_lines = files.select(
        *passthrough_cols, F.split("csv_text", r"\r?\n|\r\z").alias("lines")
    )
    with_header = with_lines.withColumn(
        "header", _parse_csv_fields(F.get("lines", 0))
    ).select(
        *passthrough_cols,
        "lines",
        F.size("header").alias("width"),
        F.array(
            *[F.array_position("header", name).cast("int") for name in DATA_COLUMNS]
        ).alias("places"),
    )
    lines = (
        with_header.select(
            *passthrough_cols,
            "width",
            "places",
            F.posexplode("lines").alias("offset", "line"),
        )
        .filter((F.col("offset") > 0) & (F.col("line") != ""))
        .withColumn("fields", _parse_csv_fields(F.col("line")))
        .withColumns(
            {
                name: F.get("fields", F.get("places", i) - 1)
                for i, name in enumerate(DATA_COLUMNS)
            }
        )
    )
    is_valid = (
        (F.regexp_count("line", F.lit('"')) % 2 == 0)
        & (F.size("fields") == F.col("width"))
        & F.forall(
            F.array(*NUMBER_COLUMNS),
            lambda number: number.isNull() | number.rlike(_NUMBER_PATTERN),
        )
        & (F.col(FLAG_COLUMN).isNull() | F.col(FLAG_COLUMN).isin("True", "False"))
    )
    typed_cols = {
        **{name: F.col(name) for name in TEXT_COLUMNS},
        **{
            name: F.nullif(F.col(name), F.lit("nan")).try_cast("double")
            for name in NUMBER_COLUMNS
        },
        FLAG_COLUMN: F.col(FLAG_COLUMN) == "True",
    }
    return lines.withColumn("valid", is_valid).select(
        *passthrough_cols,
        (F.col("offset") + 1).alias("line_no"),
        "line",
        "valid",
        *[
            F.when(F.col("valid"), value).alias(name)
            for name, value in typed_cols.items()
        ],
    )


class ResultArchive:
    """An archive of trials keyed by run name, loaded from the latest result file of each run."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, ["run_name"])

    def merge(self, files: DataFrame) -> None:
        """Upsert a batch of files. Each run's latest file is parsed only if it is newer than the stored one."""
        candidates = files.select("run_name", "saved_at", "file_id", "csv_text").filter(
            "csv_text != ''"
        )
        latest_files = top_per_group(
            candidates, ["run_name"], [F.desc("saved_at"), F.desc("file_id")], 1
        )
        if self._table.exists():
            stored_runs = self.runs().select(
                "run_name", F.struct("saved_at", "file_id").alias("stored")
            )
            is_newer = F.col("stored").isNull() | (
                F.struct("saved_at", "file_id") > F.col("stored")
            )
            latest_files = latest_files.join(stored_runs, "run_name", "left").filter(
                is_newer
            )
        updates = materialize(latest_files.select(*candidates.columns))
        trials = (
            parse_result_files(updates.drop("saved_at"))
            .filter("valid")
            .drop("line", "valid")
        )
        self._table.upsert(updates.drop("csv_text"), trials=trials)

    def runs(self) -> DataFrame:
        """Return the ``run_name``, ``saved_at`` and ``file_id`` of each run's source file."""
        return self._table.read()

    def trials(self) -> DataFrame:
        return self._table.read_details("trials")
