WITH numbers AS (
    SELECT unnest(['age', 'fnlwgt', 'education_num', 'capital_gain', 'capital_loss', 'hours_per_week']) AS feature,
        unnest([age, fnlwgt, education_num, capital_gain, capital_loss, hours_per_week])::DOUBLE AS value
    FROM census
), levels AS (
    SELECT feature, level, count(*) AS times FROM (${census_levels}) GROUP BY ALL
)
SELECT feature, 'numeric' AS role, count(*) - count(value) AS n_missing, ${value_statistics}
FROM numbers GROUP BY feature
UNION ALL BY NAME
SELECT feature, 'categorical' AS role,
    sum(if(level IS NULL, 0, times))::BIGINT AS n,
    sum(if(level IS NULL, times, 0))::BIGINT AS n_missing,
    count(level) AS n_unique,
    first(level ORDER BY times DESC, level) FILTER (level IS NOT NULL) AS top,
    max(times) FILTER (level IS NOT NULL) AS freq
FROM levels GROUP BY feature
