WITH scored AS (
    SELECT trial_id, experiment_id, model, params, coalesce(
        (mean_test_f1 - min(mean_test_f1) OVER study)
            / nullif(max(mean_test_f1) OVER study - min(mean_test_f1) OVER study, 0),
        0.5
    ) AS objective_position
    FROM (${adaptive_trials})
    WHERE mean_test_f1 IS NOT NULL
    WINDOW study AS (PARTITION BY experiment_id, model)
), ticks AS (
    SELECT *, if(
        bool_and(kind = 'number') OVER axis,
        number_value,
        dense_rank() OVER (
            axis ORDER BY list_position(['none', 'boolean', 'number', 'string'], kind), number_value, text_value
        )
    ) AS tick
    FROM scored JOIN (${param_entries}) USING (params)
    WINDOW axis AS (PARTITION BY experiment_id, model, param)
)
SELECT trial_id, param, experiment_id, model,
    coalesce((tick - min(tick) OVER axis) / nullif(max(tick) OVER axis - min(tick) OVER axis, 0), 0.5) AS axis_position,
    objective_position
FROM ticks
WINDOW axis AS (PARTITION BY experiment_id, model, param)
