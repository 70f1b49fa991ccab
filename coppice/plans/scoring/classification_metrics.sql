SELECT eval_id, model, fold, side, ${confusion_metrics}
FROM (${labelled_predictions})
GROUP BY eval_id, model, fold, side
