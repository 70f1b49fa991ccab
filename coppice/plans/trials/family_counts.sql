SELECT experiment_id, model, min(trial_id) AS first_trial_id,
    row_number() OVER (PARTITION BY experiment_id ORDER BY min(trial_id))::INT AS family_order,
    count(*) AS n_trials, count(*) FILTER (status = 'failed') AS n_failed,
    count(*) FILTER (overfit > 0.05) AS n_overfit, count(*) FILTER (passes) AS n_passing
FROM (${adaptive_trials})
GROUP BY experiment_id, model
