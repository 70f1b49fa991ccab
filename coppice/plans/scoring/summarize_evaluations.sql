SELECT *, mean_train_f1 - mean_test_f1 AS overfit, coalesce(overfit - 0.05 > 1e-9, false) AS overfit_flg
FROM (
    SELECT eval_id, model, count(*) FILTER (side = 'test') AS n_folds,
        avg(COLUMNS('accuracy|precision|recall|f1')) FILTER (side = 'test') AS 'mean_test_\0',
        stddev_pop(COLUMNS('accuracy|precision|recall|f1')) FILTER (side = 'test') AS 'std_test_\0',
        avg(f1) FILTER (side = 'train') AS mean_train_f1
    FROM (${classification_metrics})
    GROUP BY eval_id, model
)
