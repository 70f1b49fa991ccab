WITH counts AS (
    SELECT feature AS column_name, level, count(*) AS n
    FROM (SELECT feature, level FROM (${census_levels}) UNION ALL SELECT 'target', target FROM census)
    WHERE level IS NOT NULL GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY column_name) AS share,
    row_number() OVER (PARTITION BY column_name ORDER BY n DESC, level)::INT AS place
FROM counts
