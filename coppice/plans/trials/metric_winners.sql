SELECT experiment_id, metric_winner, trial_id, model, COLUMNS('^(mean|std)_test_'), params, mean_train_f1, overfit
FROM (
    SELECT *,
        unnest(['mean_test_accuracy', 'mean_test_precision', 'mean_test_recall', 'mean_test_f1']) AS metric_winner,
        unnest([mean_test_accuracy, mean_test_precision, mean_test_recall, mean_test_f1]) AS score
    FROM (${grid_trials})
)
WHERE coalesce(overfit <= 0.05, true) AND score IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY experiment_id, metric_winner ORDER BY score DESC, mean_test_f1 DESC NULLS LAST, trial_id
) = 1
