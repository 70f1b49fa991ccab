WITH inputs AS (SELECT row_id AS id, label, ${person_features} FROM (${labelled_census})),
stages AS (
    SELECT * FROM (
        SELECT model_id, len(members) AS n, unnest([1, 5, 10, 20, 50, 70, 100, 150, 200]) AS size FROM saved_models
    )
    WHERE size <= n
), predictions AS (
    SELECT model_id, size, id, (${combined_leaves} - 0.5 > 1e-9)::INT AS prediction
    FROM (${stored_leaves}) JOIN stages USING (model_id)
    WHERE member <= size GROUP BY model_id, size, id
)
SELECT * EXCLUDE ("precision", recall)
FROM (SELECT model_id, size, ${confusion_metrics} FROM predictions JOIN inputs USING (id) GROUP BY model_id, size)
