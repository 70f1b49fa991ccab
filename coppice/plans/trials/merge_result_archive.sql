WITH newest AS (
    SELECT run_name, file_id FROM result_files
    WHERE csv_text <> ''
    QUALIFY row_number() OVER (PARTITION BY run_name ORDER BY saved_at DESC, file_id DESC) = 1
)
SELECT run_name, file_id, count(*) FILTER (valid) AS n_trials, max(mean_test_f1) AS best_test_f1
FROM newest LEFT JOIN (${import_result_files}) USING (file_id)
GROUP BY run_name, file_id
