SELECT feature, level, (row_number() OVER (ORDER BY feature_no, level) - 1)::INT AS slot,
    feature || '_' || level AS column_name, n
FROM (
    SELECT feature_no, feature, coalesce(level, 'missing') AS level, count(*) AS n
    FROM (${census_levels}) GROUP BY ALL
)
