WITH inputs AS (SELECT record_id AS id, person_id, ${person_features} FROM (SELECT DISTINCT * FROM prospects)),
scores AS (SELECT model_id, id, ${combined_leaves} AS probability FROM (${stored_leaves}) GROUP BY model_id, id)
SELECT model_id, id AS record_id, person_id, probability, (probability - 0.5 > 1e-9)::INT AS prediction
FROM scores JOIN inputs USING (id)
