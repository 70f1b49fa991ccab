SELECT count(*) AS n_rows, 14 AS n_features, 8 AS n_categorical, 6 AS n_numeric FROM census
