SELECT scored_at::DATE AS day, model, ${confusion_metrics}
FROM (${labelled_predictions})
WHERE side = 'test'
GROUP BY day, model
