SELECT experiment_id, model, trial_id,
    count(score) FILTER (side = 'test') AS n_test_folds, count(score) FILTER (side = 'train') AS n_train_folds,
    avg(score) FILTER (side = 'test') AS mean_test_f1, avg(score) FILTER (side = 'train') AS mean_train_f1,
    coalesce(n_test_folds = cv_folds AND n_train_folds = cv_folds, false) AS complete,
    if(complete, mean_train_f1 - mean_test_f1 - 0.05 > 1e-9, NULL) AS overfit_flg
FROM (${latest_fold_scores}) LEFT JOIN experiments USING (experiment_id)
WHERE metric = 'f1'
GROUP BY experiment_id, model, trial_id, cv_folds
