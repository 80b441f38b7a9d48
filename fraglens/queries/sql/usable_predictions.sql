SELECT DISTINCT *, true_label = 1 AS actual, predicted_label = 1 AS predicted
FROM fold_predictions
WHERE predicted_label IS NOT NULL
