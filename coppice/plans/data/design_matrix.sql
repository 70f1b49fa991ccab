WITH vocabulary AS (${one_hot_vocabulary}),
records AS (SELECT record_id, ${person_features} FROM (SELECT DISTINCT * FROM prospects)),
cells AS (
    SELECT record_id, slot, feature, 1::DOUBLE AS cell
    FROM records JOIN vocabulary ON coalesce(levels[feature], 'missing') = level
    UNION ALL
    SELECT record_id, ((SELECT count(*) FROM vocabulary) + unnest(range(6)))::INT,
        unnest(map_keys(numbers)), unnest(map_values(numbers))
    FROM records
)
SELECT *, (SELECT count(*) + 6 FROM vocabulary)::INT AS width FROM cells
