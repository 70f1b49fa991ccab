SELECT trial_id, param, kind, number_value, text_value FROM trials JOIN (${param_entries}) USING (params)
