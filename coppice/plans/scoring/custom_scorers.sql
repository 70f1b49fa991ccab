SELECT eval_id, model, unnest(['f1', 'specificity', 'correlation']) AS scorer, tp + fp + fn + tn AS n,
    unnest([
        f1,
        coalesce(tn / nullif(tn + fp, 0), 0),
        coalesce((tp * tn - fp * fn) / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0)
    ]) AS score
FROM (
    SELECT eval_id, model, ${confusion_metrics}
    FROM (${labelled_predictions}) WHERE side = 'test' GROUP BY eval_id, model
)
