WITH inputs AS (
    SELECT record_id AS id, person_id, ${person_features} FROM prospects
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY recorded_at DESC, record_id DESC) = 1
), scores AS (
    SELECT model_id, id, ${combined_leaves} AS probability
    FROM (${stored_leaves})
    WHERE model_id = (SELECT max(model_id) FROM saved_models WHERE task = 'classify')
    GROUP BY model_id, id
)
SELECT person_id, id AS record_id, model_id, probability, (probability - 0.5 > 1e-9)::INT AS prediction
FROM scores JOIN inputs USING (id)
