-- uses: fold_f1_scores
SELECT study_id, combination_id, replicate_no, max(mean_fold_f1) FILTER (model_name = 'RF') AS rf,
       max(mean_fold_f1) FILTER (model_name = 'LR') AS lr, greatest(rf, lr) AS best
FROM fold_f1_scores
GROUP BY study_id, combination_id, replicate_no
HAVING rf IS NOT NULL AND lr IS NOT NULL
