-- NaN is found by its text: Parquet statistics omit NaN, and DuckDB may use them to skip a numeric test.
SELECT *, mean_train_f1 - mean_test_f1 AS overfit,
    coalesce(overfit < 0.05 AND mean_test_precision > 0.78 AND model <> 'RandomForest', false) AS passes
FROM (
    SELECT trial_id, experiment_id, model, params, status,
        if(COLUMNS('^mean_.*')::VARCHAR LIKE '%nan', NULL, COLUMNS('^mean_.*')) AS '\0'
    FROM trials
)
