WITH cells AS (
    SELECT fold_of_5 AS own_fold, feature_no, feature, level
    FROM (${census_levels}) JOIN (${stratified_kfold}) USING (row_id)
), levels AS (
    SELECT fold, feature_no, feature, level,
        count(*) FILTER (own_fold <> fold) AS n_train, count(*) FILTER (own_fold = fold) AS n_test
    FROM (SELECT *, unnest(range(5))::INT AS fold FROM cells) GROUP BY ALL
), features AS (
    SELECT fold, feature_no, feature, count(*) FILTER (n_train > 0) AS n_levels, sum(n_test)::BIGINT AS n_held_out,
        sum(if(n_train = 0, n_test, 0))::BIGINT AS n_unseen_rows, count(*) FILTER (n_train = 0) AS n_unseen_levels
    FROM levels GROUP BY ALL
)
SELECT * EXCLUDE (feature_no),
    (sum(n_levels) OVER (PARTITION BY fold ORDER BY feature_no) - n_levels)::BIGINT AS first_slot
FROM features WHERE n_held_out > 0
