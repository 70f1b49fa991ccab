SELECT row_id, target, CASE target WHEN '>50K' THEN 1 WHEN '<=50K' THEN 0 END AS label,
    coalesce(target = '>50K', false)::INT AS is_positive
FROM census
