SELECT trial_id, experiment_id, model, measure, value
FROM (${adaptive_trials})
UNPIVOT (value FOR measure IN (mean_train_f1, mean_test_f1))
