WITH scored AS (
    SELECT DISTINCT eval_id, model, fold, row_id, probability, label
    FROM cv_predictions JOIN (${labelled_census}) USING (row_id)
    WHERE side = 'test' AND NOT isnan(probability)
), counts AS (
    SELECT DISTINCT eval_id, model, probability AS threshold,
        count(*) OVER whole AS n, (sum(label) OVER whole)::BIGINT AS n_positive,
        (sum(label) OVER down)::BIGINT AS tp, (sum(1 - label) OVER down)::BIGINT AS fp
    FROM scored
    WINDOW whole AS (PARTITION BY eval_id, model), down AS (PARTITION BY eval_id, model ORDER BY probability DESC)
), curve AS (
    SELECT *, tp / (tp + fp) AS "precision", tp / nullif(n_positive, 0) AS recall, 2 * tp / (tp + fp + n_positive) AS f1,
        recall - coalesce(lag(recall) OVER (PARTITION BY eval_id, model ORDER BY threshold DESC), 0) AS rise
    FROM counts
), best AS (
    SELECT eval_id, model, threshold, tp, fp, "precision", recall, f1 FROM curve WHERE "precision" > 0.78::DOUBLE
    QUALIFY row_number() OVER (PARTITION BY eval_id, model ORDER BY f1 DESC, threshold DESC) = 1
)
SELECT *
FROM (SELECT eval_id, model, n, n_positive, sum("precision" * rise) AS average_precision FROM curve GROUP BY ALL)
LEFT JOIN best USING (eval_id, model)
