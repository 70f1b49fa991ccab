SELECT *, trial_index - max(if(improved, trial_index, NULL)) OVER (
    PARTITION BY experiment_id, model ORDER BY trial_id
) AS trials_since_best
FROM (
    SELECT trial_id, experiment_id, model, row_number() OVER study - 1 AS trial_index, mean_test_f1 AS objective,
        max(mean_test_f1) OVER study AS best_so_far,
        best_so_far IS DISTINCT FROM
            max(mean_test_f1) OVER (study ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS improved
    FROM (${adaptive_trials})
    WINDOW study AS (PARTITION BY experiment_id, model ORDER BY trial_id)
)
