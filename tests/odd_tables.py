"""Generate test copies of the input tables with hot keys, nulls, duplicates and deliberately malformed text."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from coppice.functions.trial_scores import MEAN_SCORES
from coppice.sources.tables import FEATURES, SCHEMAS, table_path

NAN, INF = float("nan"), float("inf")

_EDGE_CASE_PARAMS = [
    None,
    "",
    "{",
    "[1, 2]",
    "{'max_depth': 4.5, 'learning_rate': '0.1', 'gamma': None, 'subsample': True}",
    "{'max_depth': 1, 'max_depth': 7.0, 'model__gamma': -0.0, 'learning_rate': 1e-2,}",
    '{"tag": "a, \\"b\\": {c}", "max_depth": 3, "learning_rate": 0.25, "gamma": null}',
    " {'tag': 'it\\'s',\r\n 'n_estimators': 12} \n",
]
_EDGE_CASE_SCORES = {name: [None, NAN, 0.0, 0.05, 0.78, 1.0] for name in MEAN_SCORES}
_EDGE_CASE_CSV_TEXTS = [
    None,
    "",
    "model,overfit",
    'overfit,extra,model\r\n1e-3,x,"a,""b"""\r\n\r\nnan,,\r\nNaN,,\r\n.5,x\r\n1,x,"open',
    'mean_test_f1,overfit_flg\n0.5,True\n0.5,true\n 0.5,False\n"0.25",""\n',
]

# Replacement values injected into a random fraction of rows, by table and column.
_TABLE_CORRUPTIONS = {
    "census": {
        **{name: [None] for name in FEATURES},
        "workclass": [None, "missing", "", " ", "é", "é", "\U0001f333", "～", 'a"b\n'],
        "capital_loss": [None, -5, 10**7],
        "target": [None, "", ">50K ", ">50k"],
    },
    "points": {"x": [None, NAN, INF, 371.0], "y": [None, NAN, -INF]},
    "experiments": {
        "experiment_name": [None, "", "a/b=c%", "A/b=c%"],
        "parent_id": [None, 1, 999],
    },
    "search_spaces": {
        "param_type": [None, "Int", "int", "float", "categorical"],
        "low": [None, NAN, -INF, 0.5, 1000.0],
        "step": [0.0, -1.0, 0.5, NAN],
    },
    "trials": {
        "params": _EDGE_CASE_PARAMS,
        "model": ["", "XGBoost"],
        **_EDGE_CASE_SCORES,
    },
    "grid_results": {"params": _EDGE_CASE_PARAMS, **_EDGE_CASE_SCORES},
}

# Key columns and replacement values for each log table. All duplicates of a row get the same replacements.
_LOG_CORRUPTIONS = {
    "prospects": (
        ["record_id"],
        {"age": [None], "workclass": [None, "unheard of"], "person_id": [1]},
    ),
    "cv_predictions": (
        ["eval_id", "model", "fold", "row_id"],
        {"prediction": [None], "probability": [None, NAN]},
    ),
    "fold_scores": (
        ["trial_id", "fold", "attempt", "side", "metric"],
        {"score": [None, NAN], "experiment_id": [999]},
    ),
}


def write_edge_case_tables(source_dir, target_dir):
    rng = np.random.default_rng(0)

    def corrupt_rows(rows, values_by_column, fraction):
        for name, values in values_by_column.items():
            for row in rows:
                if rng.random() < fraction:
                    row[name] = values[rng.integers(len(values))]

    for name in SCHEMAS:
        table = pq.read_table(table_path(source_dir, name))
        rows = table.to_pylist()
        corrupt_rows(rows, _TABLE_CORRUPTIONS.get(name, {}), 0.15)
        if name in ("trials", "grid_results"):
            for row in rows[::3]:
                row.update(experiment_id=1, model="XGBoost")
        if name == "result_files":
            rows += [
                {**rows[i % 3], "file_id": 1000 + i, "csv_text": text}
                for i, text in enumerate(_EDGE_CASE_CSV_TEXTS)
            ]
        if name in _LOG_CORRUPTIONS:
            key_columns, values_by_column = _LOG_CORRUPTIONS[name]
            rows = list(
                {
                    tuple(row[column] for column in key_columns): row for row in rows
                }.values()
            )
            corrupt_rows(rows, values_by_column, 0.15)
            rows += rows[:1] * (len(rows) // 2) + rows[::7]
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), table_path(target_dir, name)
        )
