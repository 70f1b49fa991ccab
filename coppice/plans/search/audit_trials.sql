WITH scored AS (${adaptive_trials}),
entries AS (SELECT trial_id, name, number_value FROM scored JOIN (${param_entries}) USING (params)),
rules AS (
    SELECT trial_id, regexp_replace(param, '^model__', '') AS name, param, low, high,
        param_type IN ('int', 'float') AND isfinite(low) AND isfinite(high) AS bounded
    FROM scored JOIN search_spaces USING (experiment_id, model)
), counts AS (
    SELECT trial_id, count(DISTINCT entries.name) AS n_params,
        count(*) FILTER (param IS NULL) AS n_undeclared,
        count(*) FILTER (entries.name IS NULL) AS n_absent,
        count(entries.name) FILTER (bounded AND NOT coalesce(number_value BETWEEN low AND high, false))
            AS n_out_of_range
    FROM entries FULL JOIN rules USING (trial_id, name)
    GROUP BY trial_id
), repeats AS (
    SELECT trial_id, nullif(min(trial_id) OVER (PARTITION BY experiment_id, model, scores), trial_id) AS same_scores_as
    FROM (SELECT trial_id, experiment_id, model, list_value(*COLUMNS('^mean_')) AS scores FROM scored)
    WHERE list_count(scores) = 8
)
SELECT trial_id, experiment_id, model, coalesce(COLUMNS('^n_.*'), 0)::INT AS '\0', same_scores_as
FROM scored LEFT JOIN counts USING (trial_id) LEFT JOIN repeats USING (trial_id)
