SELECT experiment_id, metric_winner, trial_id, model,
    unnest(['accuracy', 'precision', 'recall', 'f1']) AS metric,
    unnest([mean_test_accuracy, mean_test_precision, mean_test_recall, mean_test_f1]) AS mean,
    unnest([std_test_accuracy, std_test_precision, std_test_recall, std_test_f1]) AS std
FROM (${metric_winners})
