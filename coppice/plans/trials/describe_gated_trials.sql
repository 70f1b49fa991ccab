SELECT model, measure, ${value_statistics}
FROM (${adaptive_trials})
UNPIVOT (value FOR measure IN (mean_test_f1, mean_test_accuracy, mean_test_precision, mean_test_recall, overfit))
WHERE passes
GROUP BY model, measure
