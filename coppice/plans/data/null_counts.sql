SELECT feature, role, n, n_missing FROM (${profile_columns})
