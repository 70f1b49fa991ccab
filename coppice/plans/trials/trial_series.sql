SELECT trial_id, experiment_id, model, mean_train_f1, mean_test_f1,
    row_number() OVER (PARTITION BY experiment_id, model ORDER BY trial_id) - 1 AS trial_index
FROM (${adaptive_trials})
