MAP {'x': if(x::VARCHAR LIKE '%nan', NULL, x)} AS numbers, MAP {'x': NULL::VARCHAR} AS levels, 'regress' AS task
