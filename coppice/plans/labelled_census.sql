SELECT *, (target = '>50K')::INT AS label FROM census WHERE target IN ('>50K', '<=50K')
