-- Brute force: every record against every labelled person.
WITH people AS (
    SELECT row_id, label, ${person_features} FROM (${labelled_census})
), known_levels AS (
    SELECT list(DISTINCT entry) AS entries FROM (SELECT unnest(map_entries(levels)) AS entry FROM people)
), records AS (
    SELECT *, len(list_filter(map_entries(levels), lambda entry: NOT list_contains(entries, entry))) AS n_unseen
    FROM (SELECT *, ${person_features} FROM (SELECT DISTINCT * FROM prospects)), known_levels
), nearest AS (
    SELECT record_id, min({
        'squared': (coalesce(r.age, 0) - coalesce(p.age, 0)) ** 2
            + (coalesce(r.fnlwgt, 0) - coalesce(p.fnlwgt, 0)) ** 2
            + (coalesce(r.education_num, 0) - coalesce(p.education_num, 0)) ** 2
            + (coalesce(r.capital_gain, 0) - coalesce(p.capital_gain, 0)) ** 2
            + (coalesce(r.capital_loss, 0) - coalesce(p.capital_loss, 0)) ** 2
            + (coalesce(r.hours_per_week, 0) - coalesce(p.hours_per_week, 0)) ** 2
            + if(r.workclass IS DISTINCT FROM p.workclass, 2, 0)
            + if(r.education IS DISTINCT FROM p.education, 2, 0)
            + if(r.marital_status IS DISTINCT FROM p.marital_status, 2, 0)
            + if(r.occupation IS DISTINCT FROM p.occupation, 2, 0)
            + if(r.relationship IS DISTINCT FROM p.relationship, 2, 0)
            + if(r.race IS DISTINCT FROM p.race, 2, 0)
            + if(r.sex IS DISTINCT FROM p.sex, 2, 0)
            + if(r.native_country IS DISTINCT FROM p.native_country, 2, 0)
            - n_unseen,
        'row_id': row_id, 'label': label}, 3) AS three
    FROM records AS r, (${labelled_census}) AS p
    GROUP BY record_id
)
SELECT record_id, three[1].row_id AS neighbor_1, three[2].row_id AS neighbor_2, three[3].row_id AS neighbor_3,
    sqrt(three[-1].squared) AS distance, list_avg(list_transform(three, lambda n: n.label)) AS probability,
    (probability > 0.5)::INT AS prediction
FROM nearest
