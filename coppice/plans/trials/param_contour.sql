WITH numbers AS (SELECT params, param, number_value FROM (${param_entries}) WHERE kind = 'number'),
pairs AS (
    SELECT experiment_id, mean_test_f1, a.param AS x_param, a.number_value AS x, b.number_value AS y
    FROM (${adaptive_trials}) JOIN numbers AS a USING (params) JOIN numbers AS b USING (params)
    WHERE model = 'XGBoost' AND mean_test_f1 IS NOT NULL
        AND a.param IN ('gamma', 'max_depth') AND b.param = 'learning_rate'
), scaled AS (
    SELECT *, coalesce(10 * (x - min(x) OVER chart) / nullif(max(x) OVER chart - min(x) OVER chart, 0), 0) AS across,
        coalesce(10 * (y - min(y) OVER chart) / nullif(max(y) OVER chart - min(y) OVER chart, 0), 0) AS up
    FROM pairs
    WINDOW chart AS (PARTITION BY experiment_id, x_param)
)
SELECT experiment_id, x_param, least(floor(across + 1e-9), 9)::INT AS x_bin, least(floor(up + 1e-9), 9)::INT AS y_bin,
    count(*) AS n_trials, avg(mean_test_f1) AS mean_f1, max(mean_test_f1) AS best_f1
FROM scaled GROUP BY ALL
