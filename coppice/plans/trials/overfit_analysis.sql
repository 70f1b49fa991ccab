WITH scores AS (
    SELECT experiment_id, model, measure, value FROM (${adaptive_trials})
    UNPIVOT (value FOR measure IN (
        mean_test_accuracy, mean_test_precision, mean_test_recall, mean_test_f1, mean_train_f1, overfit
    ))
), boxes AS (
    SELECT experiment_id, model, measure, ${value_statistics} FROM scores GROUP BY experiment_id, model, measure
), whiskers AS (
    SELECT experiment_id, model, measure,
        least(min(value) FILTER (inside), any_value(q1)) AS whisker_low,
        greatest(max(value) FILTER (inside), any_value(q3)) AS whisker_high,
        count(*) FILTER (NOT inside) AS n_outliers,
        if(measure = 'overfit', count(*) FILTER (value > 0.05), NULL) AS n_overfit
    FROM (
        SELECT *, greatest(q1 - value, value - q3) <= 1.5 * (q3 - q1) + 1e-9 AS inside
        FROM scores JOIN boxes USING (experiment_id, model, measure)
    )
    GROUP BY experiment_id, model, measure
)
SELECT * FROM boxes JOIN whiskers USING (experiment_id, model, measure)
