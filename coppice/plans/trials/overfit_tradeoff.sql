SELECT trial_id, experiment_id, model, mean_test_f1, mean_test_accuracy, overfit,
    CASE WHEN overfit < 0 THEN 'negative' WHEN overfit <= 0.05 THEN 'safe'
        WHEN overfit > 0.05 THEN 'overfit' END AS zone,
    0.05 - overfit AS headroom
FROM (${adaptive_trials})
