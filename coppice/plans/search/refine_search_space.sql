WITH leaders AS (
    SELECT experiment_id, model, params FROM (${adaptive_trials})
    WHERE overfit < 0.05
    QUALIFY row_number() OVER (
        PARTITION BY experiment_id, model ORDER BY mean_test_f1 - 0.5 * overfit DESC, trial_id
    ) <= 3
), held AS (
    SELECT experiment_id, model, name, number_value FROM leaders JOIN (${param_entries}) USING (params)
)
SELECT s.experiment_id, s.model, param, low, high, count(number_value)::INT AS n_support,
    coalesce(min(number_value), low) AS new_low, coalesce(max(number_value), high) AS new_high
FROM search_spaces AS s
LEFT JOIN held ON held.experiment_id = s.experiment_id AND held.model = s.model
    AND name = regexp_replace(param, '^model__', '') AND number_value BETWEEN low AND high
WHERE param_type IN ('int', 'float') AND isfinite(low) AND isfinite(high) AND low <= high
GROUP BY s.experiment_id, s.model, param, low, high
