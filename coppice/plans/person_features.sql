MAP {'age': age, 'fnlwgt': fnlwgt, 'education_num': education_num, 'capital_gain': capital_gain,
     'capital_loss': capital_loss, 'hours_per_week': hours_per_week} AS numbers,
MAP {'workclass': workclass, 'education': education, 'marital_status': marital_status, 'occupation': occupation,
     'relationship': relationship, 'race': race, 'sex': sex, 'native_country': native_country} AS levels,
'classify' AS task
