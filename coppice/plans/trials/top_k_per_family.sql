SELECT experiment_id, model, trial_id, mean_test_f1 - 0.3 * overfit AS robust_f1,
    row_number() OVER (PARTITION BY experiment_id, model ORDER BY robust_f1 DESC, trial_id)::INT AS place,
    overfit, mean_test_precision, mean_test_accuracy, mean_test_precision - 0.78 AS precision_margin
FROM (${adaptive_trials})
WHERE passes
QUALIFY place <= 3
