SELECT experiment_id, model, trial_id, metric,
    count(*) FILTER (side = 'test') AS n_test_folds,
    avg(score) FILTER (side = 'test') AS mean_test,
    stddev_pop(score) FILTER (side = 'test') AS std_test,
    count(*) FILTER (side = 'train') AS n_train_folds,
    avg(score) FILTER (side = 'train') AS mean_train,
    stddev_pop(score) FILTER (side = 'train') AS std_train,
    mean_train - mean_test AS gap
FROM (${latest_fold_scores})
WHERE score IS NOT NULL
GROUP BY experiment_id, model, trial_id, metric
