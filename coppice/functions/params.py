"""Parse hyperparameters serialized as Python dict literals or JSON objects.

Nearly all inputs have no escape sequences or unusual number formats and are parsed with regular expressions in
the JVM. The rest fall back to a UDF that uses ``ast.literal_eval`` and ``json.loads``. Input is never executed.
"""

from __future__ import annotations

import ast
import json
import warnings
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.functions.columns import is_whole
from coppice.runtime import ship_package

# Grid searches prefix each parameter name with its pipeline step.
STEP_PREFIX = "model__"

# Spark SQL type of each known parameter.
PARAM_TYPES = {
    "n_estimators": "bigint",
    "max_depth": "bigint",
    "learning_rate": "double",
    "subsample": "double",
    "gamma": "double",
    "max_samples": "double",
    "max_features": "string",
}
MAX_PARAM_COLUMNS = 1_000
BOOSTING_PARAMS = ("n_estimators", "learning_rate", "max_depth", "subsample", "gamma")

_DOUBLE_QUOTED = r'"[^"\\\x00-\x1f]*+"'
_QUOTED = rf"(?:'[^'\\\x00-\x1f]*+'|{_DOUBLE_QUOTED})"
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_PYTHON_ENTRY = (
    rf"{_QUOTED} *+: *+(?:{_QUOTED}|{_NUMBER}|None|True|False) *+(?:, *+|(?=\}}))"
)
_JSON_ENTRY = rf'{_DOUBLE_QUOTED} *+: *+(?:{_DOUBLE_QUOTED}|{_NUMBER}|null|true|false) *+(?:, *+(?=")|(?=\}}))'
_SIMPLE_DICT_PATTERN = (
    rf"\A *+\{{ *+(?:(?:{_PYTHON_ENTRY})*+|(?:{_JSON_ENTRY})*+)\}} *+\z"
)
_SIMPLE_ENTRY_PATTERN = rf"({_QUOTED}) *+: *+({_QUOTED}|[^}}, ]++)"

_ENTRIES_TYPE = "array<struct<param: string, kind: string, number_value: double, text_value: string>>"
_ARROW_ENTRY_TYPE = pa.struct(
    {
        "param": pa.string(),
        "kind": pa.string(),
        "number_value": pa.float64(),
        "text_value": pa.string(),
    }
)


def with_param_entries(trials: DataFrame, strip_prefix: bool = False) -> DataFrame:
    """Parse ``params`` into ``entries``, an array of (``param``, ``kind``, ``number_value``, ``text_value``).

    ``kind`` is ``number``, ``string``, ``boolean`` or ``none``. Duplicate keys keep their last value. Input
    that is not a dictionary of these types produces an empty array.
    """
    ship_package(trials.sparkSession)
    params_col = F.col("params")
    is_simple = F.coalesce(params_col.rlike(_SIMPLE_DICT_PATTERN), F.lit(True))
    fallback_entries = F.arrow_udf(_parse_fallback_batch, _ENTRIES_TYPE)(params_col)
    keys, tokens = (
        F.regexp_extract_all(params_col, F.lit(_SIMPLE_ENTRY_PATTERN), group)
        for group in (1, 2)
    )
    # The outer transform only binds the entries to a lambda variable, to avoid reparsing them for each comparison.
    simple_entries = F.transform(
        F.array(F.zip_with(keys, tokens, _parse_simple_entry)), _deduplicate_entries
    )[0]

    def add_entries(df: DataFrame, entries: Column) -> DataFrame:
        if strip_prefix:
            entries = F.transform(
                entries,
                lambda entry: entry.withField("param", strip_step_prefix(entry.param)),
            )
        return df.withColumn("entries", F.coalesce(entries, F.array()))

    return add_entries(trials.filter(is_simple), simple_entries).union(
        add_entries(trials.filter(~is_simple), fallback_entries)
    )


def explode_entries(trials: DataFrame, strip_prefix: bool = False) -> DataFrame:
    """Explode to one row per trial and parameter, replacing ``params`` with the entry's fields."""
    # With an inner explode, Spark would parse every string a second time to filter out empty arrays.
    exploded_df = with_param_entries(trials, strip_prefix).select(
        "*", F.inline_outer("entries")
    )
    return exploded_df.drop("params", "entries").dropna(subset="param")


def strip_step_prefix(name: Column | str) -> Column:
    return F.regexp_replace(name, rf"\A{STEP_PREFIX}", "")


def get_param_entry(name: Column | str) -> Column:
    """Look up a parameter in ``entries``, returning null if it is missing."""
    return F.get("entries", F.array_position("entries.param", name).cast("int") - 1)


def typed_param(name: str, data_type: str) -> Column:
    """Extract a parameter as ``string``, ``boolean``, ``double`` or ``bigint``; null if missing or of another type."""
    entry = get_param_entry(name)
    if data_type == "string":
        return F.when(entry.kind == "string", entry.text_value)
    if data_type == "boolean":
        return F.when(entry.kind == "boolean", entry.text_value == "true")
    if data_type == "bigint":
        return F.when(
            is_whole(entry.number_value), entry.number_value.try_cast("bigint")
        )
    return entry.number_value


def param_columns(names: Iterable[str] = tuple(PARAM_TYPES)) -> list[Column]:
    """Return a typed column for each known parameter in ``names``."""
    return [typed_param(name, PARAM_TYPES[name]).alias(name) for name in names]


def infer_param_columns(parsed_df: DataFrame) -> dict[str, Column]:
    """Return a column for each parameter in the ``entries`` of ``parsed_df``, inferring the narrowest type.

    Parameters with mixed types become strings. Case-insensitive name collisions are resolved with a ``param_`` prefix.
    """
    type_name = F.when(F.col("kind") == "number", "double").when(
        F.col("kind") != "none", F.col("kind")
    )
    is_long = is_whole(F.col("number_value")) & (F.abs("number_value") < 2.0**63)
    by_param = (
        parsed_df.select(F.inline_outer("entries"))
        .dropna(subset="param")
        .groupBy("param")
    )
    summaries = (
        by_param.agg(F.collect_set(type_name), F.every(is_long))
        .orderBy("param")
        .take(MAX_PARAM_COLUMNS + 1)
    )
    if len(summaries) > MAX_PARAM_COLUMNS:
        raise ValueError(
            f"more than {MAX_PARAM_COLUMNS} parameters cannot be columns; use explode_entries"
        )

    columns = {}
    used_names = {name.lower() for name in parsed_df.columns}
    for param, type_names, all_long in summaries:
        name, entry = param, get_param_entry(param)
        while name.lower() in used_names:
            name = f"param_{name}"
        used_names.add(name.lower())
        if len(type_names) == 1:
            columns[name] = typed_param(param, "bigint" if all_long else type_names[0])
        else:
            columns[name] = F.coalesce(
                entry.text_value, entry.number_value.cast("string")
            )
    return columns


def _unquote(token: Column) -> Column:
    return token.substr(F.lit(2), F.length(token) - 2)


def _parse_simple_entry(key: Column, token: Column) -> Column:
    first_char = token.substr(1, 1)
    is_string = first_char.isin(*"'\"")
    is_boolean = first_char.isin(*"TFtf")
    is_number = first_char.isin(*"-0123456789")
    kind = (
        F.when(is_number, "number")
        .when(is_string, "string")
        .when(is_boolean, "boolean")
        .otherwise("none")
    )
    return F.struct(
        _unquote(key).alias("param"),
        kind.alias("kind"),
        F.when(is_number, token.try_cast("double")).alias("number_value"),
        F.when(is_string, _unquote(token))
        .when(is_boolean, F.lower(token))
        .alias("text_value"),
    )


def _deduplicate_entries(entries: Column) -> Column:
    def is_last_occurrence(entry: Column, i: Column) -> Column:
        return ~F.array_contains(
            F.slice(entries["param"], i + 2, F.size(entries)), entry["param"]
        )

    return F.filter(entries, is_last_occurrence)


def _parse_fallback_batch(texts: pa.Array) -> pa.Array:
    with warnings.catch_warnings(action="ignore", category=SyntaxWarning):
        entries = [_parse_entries(text.strip()) for text in texts.to_pylist()]
    return pa.array(entries, pa.list_(_ARROW_ENTRY_TYPE))


def _parse_entries(text: str) -> list[tuple]:
    for parse in (ast.literal_eval, json.loads):
        try:
            parsed = parse(text)
            return [
                (_join_surrogate_pairs(key), *_to_typed_value(value))
                for key, value in dict.items(parsed)
            ]
        except (
            ValueError,
            SyntaxError,
            TypeError,
            OverflowError,
            RecursionError,
            MemoryError,
        ):
            continue
    return []


def _to_typed_value(value: object) -> tuple[str, float | None, str | None]:
    if value is None:
        return "none", None, None
    if isinstance(value, bool):
        return "boolean", None, str(value).lower()
    if isinstance(value, int | float):
        return "number", float(value), None
    return "string", None, _join_surrogate_pairs(value)


def _join_surrogate_pairs(value: object) -> str:
    """Combine UTF-16 surrogate pairs produced by JSON escapes. Raises TypeError if ``value`` is not a string."""
    return str.encode(value, "utf-16", "surrogatepass").decode("utf-16", "replace")
