SELECT row_id, label, (3 * rank // size)::INT AS fold_of_3, (5 * rank // size)::INT AS fold_of_5
FROM (
    SELECT *, row_number() OVER (PARTITION BY label ORDER BY row_id) - 1 AS rank,
        count(*) OVER (PARTITION BY label) AS size
    FROM (${labelled_census})
)
