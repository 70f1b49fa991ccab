SELECT *, count(problem) OVER (PARTITION BY experiment_id, model) = 0 AS space_valid
FROM (
    SELECT experiment_id, model, param, regexp_replace(param, '^model__', '') AS name, CASE
        WHEN param_type IS NULL OR param_type NOT IN ('int', 'float', 'categorical') THEN 'unknown_type'
        WHEN param_type = 'categorical' THEN if(coalesce(len(choices), 0) = 0, 'no_choices', NULL)
        WHEN NOT coalesce(isfinite(low) AND isfinite(high), false) THEN 'missing_bound'
        WHEN low > high THEN 'reversed_bounds'
        WHEN NOT (isfinite(step) AND step > 0) THEN 'bad_step'
        WHEN param_type = 'int' AND (low <> floor(low) OR high <> floor(high) OR step <> floor(step)) THEN 'not_whole'
    END AS problem
    FROM search_spaces
)
