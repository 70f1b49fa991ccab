import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coppice.functions.params import param_columns, with_param_entries
from coppice.runtime import create_small_dataframe

VALUES = (
    st.none()
    | st.booleans()
    | st.text()
    | st.integers(-(2**53), 2**53)
    | st.floats(-1e300, 1e300)
)


def parse(spark, texts, **options):
    df = create_small_dataframe(
        spark,
        [{"i": i, "params": text} for i, text in enumerate(texts)],
        "i int, params string",
    )

    def decode_value(entry):
        return {
            "number": entry.number_value,
            "boolean": entry.text_value == "true",
        }.get(entry.kind, entry.text_value)

    parsed_rows = with_param_entries(df, **options).orderBy("i").collect()
    assert all(
        len({entry.param for entry in row.entries}) == len(row.entries)
        for row in parsed_rows
    )
    return [
        {entry.param: decode_value(entry) for entry in row.entries}
        for row in parsed_rows
    ]


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.dictionaries(st.text("ab:,{} '\"é"), VALUES, max_size=5),
        min_size=25,
        max_size=25,
    )
)
def test_dicts_round_trip_through_repr_and_json(spark, dictionaries):
    assert (
        parse(spark, [*map(repr, dictionaries), *map(json.dumps, dictionaries)])
        == dictionaries * 2
    )


def test_quoted_strings_are_preserved_verbatim(spark):
    text = (
        """{'a': None, 'b': 'None', 'c': '5', "d: 1, 'e'": "{'f': True}", 'g': '',}"""
    )
    assert parse(spark, [text]) == [
        {"a": None, "b": "None", "c": "5", "d: 1, 'e'": "{'f': True}", "g": ""}
    ]


def test_parses_uncommon_literals_and_duplicate_keys(spark):
    texts = [
        "\t{'a': 1_000, 'b': 0x10, 'c': +.5, 'd': r'x' 'y'}\n",
        "{'a': 1, 'b': 2, \"a\": 3}",
    ]
    assert parse(spark, texts) == [
        {"a": 1000, "b": 16, "c": 0.5, "d": "xy"},
        {"a": 3, "b": 2},
    ]


def test_malformed_input_yields_no_entries_and_is_not_executed(spark, tmp_path):
    marker = tmp_path / "executed"
    # Synthetic inputs that are deliberately malformed or malicious.
    texts = [
        None,
        "",
        "17",
        "[1]",
        "{'a': 1",
        "{'a': true}",
        '{"a": null,}',
        "{'a': 007}",
        "{'a': 1} x",
        "{" * 5000,
    ]
    texts += ["{1: 2}", "{'a'}", f"{{'a': open({str(marker)!r}, 'w')}}"]
    assert parse(spark, texts) == [{}] * len(texts)
    assert not marker.exists()


def test_long_input_is_not_truncated(spark):
    params = {"note": "x" * 200_000, **{f"p{i}": i for i in range(1000)}}
    assert parse(spark, [repr(params)]) == [params]


def test_only_one_leading_prefix_is_removed(spark):
    text = "{'model__a': 1, 'model__model__b': 2, 'my_model__c': 3}"
    assert parse(spark, [text], strip_prefix=True) == [
        {"a": 1, "model__b": 2, "my_model__c": 3}
    ]


@pytest.mark.parametrize(
    "params, expected",
    [
        ({"max_depth": 120.0, "gamma": 4, "max_features": "sqrt"}, (120, 4.0, "sqrt")),
        ({"max_depth": 2.5, "gamma": "4", "max_features": True}, (None, None, None)),
        ({"max_depth": 1e30, "gamma": True}, (None, None, None)),
    ],
)
def test_param_columns_are_null_on_type_mismatch(spark, params, expected):
    parsed_df = with_param_entries(
        create_small_dataframe(spark, [{"params": repr(params)}], "params string")
    )
    assert (
        tuple(
            parsed_df.select(
                *param_columns(["max_depth", "gamma", "max_features"])
            ).first()
        )
        == expected
    )
