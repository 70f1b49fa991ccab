from pyspark.sql import functions as F

from coppice.operators.score_logs import join_prediction_labels


def test_prediction_log_partition_sizes_are_bounded(spark, limits):
    log_df = spark.range(8000).selectExpr(
        "id % 4000 AS row_id", "int(id % 2) AS prediction"
    )
    with limits(taskRows=200):
        joined_df = join_prediction_labels(
            log_df, spark.range(4000).selectExpr("id AS row_id", "1 AS label")
        )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) <= 200
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()
