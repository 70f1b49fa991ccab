SELECT row_id, target,
    unnest(range(8)) AS feature_no,
    unnest(['workclass', 'education', 'marital_status', 'occupation',
            'relationship', 'race', 'sex', 'native_country']) AS feature,
    unnest([workclass, education, marital_status, occupation, relationship, race, sex, native_country]) AS level
FROM census
