SELECT DISTINCT eval_id, model, fold, side, row_id, scored_at, prediction, label
FROM cv_predictions JOIN (${labelled_census}) USING (row_id)
WHERE prediction IS NOT NULL
