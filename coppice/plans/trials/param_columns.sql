SELECT params, count(*)::INT AS n_params,
    max(number_value) FILTER (key = 'n_estimators' AND number_value % 1 = 0)::BIGINT AS n_estimators,
    max(number_value) FILTER (key = 'max_depth' AND number_value % 1 = 0)::BIGINT AS max_depth,
    max(number_value) FILTER (key = 'learning_rate') AS learning_rate,
    max(number_value) FILTER (key = 'subsample') AS subsample,
    max(number_value) FILTER (key = 'gamma') AS gamma,
    max(number_value) FILTER (key = 'max_samples') AS max_samples,
    max(text_value) FILTER (key = 'max_features' AND kind = 'string') AS max_features
FROM entries GROUP BY params
