SELECT * REPLACE (if(score::VARCHAR LIKE '%nan', NULL, score) AS score)
FROM fold_scores
QUALIFY row_number() OVER (PARTITION BY trial_id, fold, side, metric ORDER BY attempt DESC) = 1
