import numpy as np
import pytest
from coppice.learning.stored import score_with_stored_models
from coppice.plans.datasets import load_stored_models
from coppice.runtime import create_small_dataframe
from coppice.sources.tables import SCHEMAS
from tests.support import frame, make_people

NEW_PEOPLE = make_people(200, seed=1)
NEW_PEOPLE.loc[:5, ["job", "age"]] = ["acrobat", np.nan]


def test_stored_models_support_all_combiners(spark):
    members = [
        {"weight": weight, "nodes": [{"leaf_value": value}]}
        for weight, value in ((2, 10), (1, 1), (1, 2))
    ]
    combiners = ["mean", "sum", "logistic", "median"]
    models = [
        {"model_id": i, "combiner": c, "base_score": -23, "members": members}
        for i, c in enumerate(combiners)
    ]
    scored_df = score_with_stored_models(
        spark.range(1),
        create_small_dataframe(spark, models, SCHEMAS["saved_models"]),
        ["id"],
    )
    assert [row.score for row in scored_df.orderBy("model_id").collect()] == [
        5.75,
        0,
        0.5,
        2,
    ]


def test_scoring_rejects_missing_features_and_allows_empty_model_set(spark, small_data):
    with pytest.raises(ValueError, match="reads x"):
        score_with_stored_models(
            spark.range(1), load_stored_models(spark, small_data, "regress"), ["id"]
        )
    assert (
        score_with_stored_models(
            spark.range(1), load_stored_models(spark, small_data, "rank"), ["id"]
        ).collect()
        == []
    )
