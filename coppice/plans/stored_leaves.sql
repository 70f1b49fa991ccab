-- The leaf that each row of inputs(id, numbers, levels, task) reaches in every member of the stored models.
WITH RECURSIVE trees AS (
    SELECT model_id, task, combiner, base_score, generate_subscripts(members, 1) AS member, unnest(members) AS tree
    FROM saved_models
), nodes AS MATERIALIZED (
    SELECT model_id, member, generate_subscripts(tree.nodes, 1) - 1 AS position, unnest(tree.nodes, max_depth := 2)
    FROM trees
), cells AS MATERIALIZED (
    SELECT id, feature, numbers[feature] AS number, levels[feature] AS level
    FROM (SELECT *, unnest(list_distinct(map_keys(numbers) || map_keys(levels))) AS feature FROM inputs)
), walk AS (
    SELECT id, model_id, member, 0 AS position FROM inputs JOIN trees USING (task)
    UNION ALL
    SELECT id, model_id, member, CASE
        WHEN number <= threshold OR list_contains(left_levels, level)
            OR (number IS NULL AND level IS NULL AND missing_left) THEN left_node
        ELSE right_node END
    FROM walk JOIN nodes USING (model_id, member, position) JOIN cells USING (id, feature)
)
SELECT id, model_id, member, combiner, base_score, tree.weight AS weight, leaf_value
FROM walk JOIN nodes USING (model_id, member, position) JOIN trees USING (model_id, member)
WHERE feature IS NULL
