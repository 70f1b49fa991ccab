SELECT trial_id, experiment_id, model,
    rank() OVER (study ORDER BY mean_test_accuracy DESC NULLS LAST)::INT AS rank_test_accuracy,
    rank() OVER (study ORDER BY mean_test_precision DESC NULLS LAST)::INT AS rank_test_precision,
    rank() OVER (study ORDER BY mean_test_recall DESC NULLS LAST)::INT AS rank_test_recall,
    rank() OVER (study ORDER BY mean_test_f1 DESC NULLS LAST)::INT AS rank_test_f1
FROM (${grid_trials})
WINDOW study AS (PARTITION BY experiment_id, model)
