SELECT experiment_id, row_number() OVER (PARTITION BY experiment_id ORDER BY mean_test_f1 DESC, trial_id)::INT AS place,
    trial_id, model, params, mean_test_f1, std_test_f1, overfit
FROM (${grid_trials})
WHERE coalesce(overfit <= 0.05, true) AND mean_test_f1 IS NOT NULL
QUALIFY place <= 10
