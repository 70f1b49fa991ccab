WITH inputs AS (SELECT point_id AS id, ${point_features} FROM points)
SELECT model_id, id AS point_id, first_round, end_round,
    any_value(base_score) + sum(if(member > first_round AND member <= end_round, weight * leaf_value, 0)) AS prediction
FROM (
    SELECT *, unnest([0, 1, 2, 5, 10, 20]) AS first_round, unnest([1, 2, 5, 10, 20, 50]) AS end_round
    FROM (${stored_leaves})
)
WHERE combiner = 'sum'
GROUP BY model_id, id, first_round, end_round
