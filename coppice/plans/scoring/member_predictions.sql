WITH span AS (SELECT min(x) AS low, max(x) AS high FROM points WHERE isfinite(x) AND isfinite(y) HAVING count(*) > 0),
inputs AS (
    SELECT id, x, ${point_features}
    FROM (SELECT id, low + id * (high - low) / 99 AS x FROM span, range(100) AS probes(id))
), leaves AS (${stored_leaves}),
running AS (
    SELECT model_id, id, last, ${combined_leaves} AS running_prediction
    FROM leaves JOIN (SELECT DISTINCT model_id, member AS last FROM leaves) USING (model_id)
    WHERE member <= last GROUP BY model_id, id, last
)
SELECT model_id, member::INT AS member, id::INT AS probe, x, leaf_value AS member_value, running_prediction,
    member = max(member) OVER (PARTITION BY model_id) AS is_last
FROM leaves JOIN running USING (model_id, id) JOIN inputs USING (id)
WHERE member = last
