WITH RECURSIVE axes AS (
    SELECT experiment_id, model, param, choices,
        row_number() OVER (PARTITION BY experiment_id, model ORDER BY param) AS axis,
        count(*) OVER (PARTITION BY experiment_id, model) AS n_axes
    FROM search_spaces JOIN experiments USING (experiment_id)
    WHERE search_kind = 'grid'
), options AS (
    SELECT *, unnest(choices) AS choice, generate_subscripts(choices, 1) - 1 AS digit FROM axes
), combinations AS (
    SELECT experiment_id, model, axis, n_axes, digit AS candidate, [{'param': param, 'choice': choice}] AS chosen
    FROM options WHERE axis = 1
    UNION ALL
    SELECT experiment_id, model, next.axis, next.n_axes, candidate * len(choices) + digit,
        list_append(chosen, {'param': param, 'choice': choice})
    FROM combinations JOIN options AS next USING (experiment_id, model)
    WHERE next.axis = combinations.axis + 1
)
SELECT experiment_id, model, candidate, unnest(chosen, max_depth := 2) FROM combinations WHERE axis = n_axes
