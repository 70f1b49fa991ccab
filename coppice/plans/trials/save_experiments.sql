WITH runs AS (
    SELECT coalesce(experiment_name, strftime(started_at, 'experiment_%Y-%m-%d_%H-%M')) AS run_name,
        experiment_id, cv_folds
    FROM experiments
    QUALIFY row_number() OVER (PARTITION BY run_name ORDER BY started_at DESC, experiment_id DESC) = 1
), spaces AS (
    SELECT experiment_id, count(*) AS n FROM search_spaces GROUP BY experiment_id
)
SELECT run_name, experiment_id, cv_folds, coalesce(any_value(spaces.n), 0) AS n_space_rows, count(trial_id) AS n_trials,
    count(DISTINCT model) AS n_studies, max(mean_test_f1) AS best_test_f1
FROM runs LEFT JOIN spaces USING (experiment_id) LEFT JOIN (${adaptive_trials}) USING (experiment_id)
GROUP BY run_name, experiment_id, cv_folds
