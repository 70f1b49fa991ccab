WITH inputs AS (SELECT point_id AS id, y, ${point_features} FROM points),
scores AS (SELECT model_id, id, ${combined_leaves} AS prediction FROM (${stored_leaves}) GROUP BY model_id, id)
SELECT model_id, id AS point_id, prediction, if(isfinite(y), y - prediction, NULL) AS residual
FROM scores JOIN inputs USING (id)
