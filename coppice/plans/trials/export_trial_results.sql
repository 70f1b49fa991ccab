SELECT trial_id, experiment_id, nullif(model, '') AS model, nullif(params, '') AS params, COLUMNS('^mean_'),
    overfit, coalesce(overfit > 0.05, false) AS overfit_flg
FROM (${adaptive_trials})
