SELECT *, mean_train_f1 - mean_test_f1 AS overfit
FROM (
    SELECT trial_id, experiment_id, model, params,
        if(COLUMNS('^(?:mean|std)_.*')::VARCHAR LIKE '%nan', NULL, COLUMNS('^(?:mean|std)_.*')) AS '\0'
    FROM grid_results
)
