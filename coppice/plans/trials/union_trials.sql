WITH names AS (SELECT params, string_agg(name, ',' ORDER BY name) AS joined FROM (${param_entries}) GROUP BY params)
SELECT origin, trial_id, experiment_id, model, status, coalesce(joined, '') AS param_names,
    COLUMNS('^(mean|std)_'), overfit, coalesce(overfit > 0.05, false) AS overfit_flg
FROM (
    SELECT *, 'adaptive' AS origin FROM (${adaptive_trials})
    UNION ALL BY NAME
    SELECT *, 'grid' AS origin FROM (${grid_trials})
) LEFT JOIN names USING (params)
