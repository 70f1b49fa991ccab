SELECT file_id, line_no, valid, field['model'] AS model, field['params'] AS params,
    nullif(field['mean_test_accuracy'], 'nan')::DOUBLE AS mean_test_accuracy,
    nullif(field['mean_test_precision'], 'nan')::DOUBLE AS mean_test_precision,
    nullif(field['mean_test_recall'], 'nan')::DOUBLE AS mean_test_recall,
    nullif(field['mean_test_f1'], 'nan')::DOUBLE AS mean_test_f1,
    nullif(field['mean_train_accuracy'], 'nan')::DOUBLE AS mean_train_accuracy,
    nullif(field['mean_train_precision'], 'nan')::DOUBLE AS mean_train_precision,
    nullif(field['mean_train_recall'], 'nan')::DOUBLE AS mean_train_recall,
    nullif(field['mean_train_f1'], 'nan')::DOUBLE AS mean_train_f1,
    nullif(field['overfit'], 'nan')::DOUBLE AS overfit,
    field['overfit_flg'] = 'True' AS overfit_flg
FROM (SELECT * REPLACE (if(valid, field, NULL) AS field) FROM (${result_lines}))
