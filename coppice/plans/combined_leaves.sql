CASE any_value(combiner)
    WHEN 'mean' THEN sum(weight * leaf_value) / sum(weight)
    WHEN 'sum' THEN any_value(base_score) + sum(weight * leaf_value)
    WHEN 'logistic' THEN 1 / (1 + exp(-any_value(base_score) - sum(weight * leaf_value)))
    ELSE list_reduce(
        list_sort(list({'value': leaf_value, 'weight': weight}) FILTER (combiner = 'median')),
        lambda so_far, leaf:
            if(so_far.weight >= 0, so_far, {'value': leaf.value, 'weight': so_far.weight + leaf.weight}),
        {'value': NULL::DOUBLE, 'weight': -sum(weight) / 2}
    ).value
END
