-- uses: replicate_scores
SELECT study_id, combination_id, combination, count(*)::INT AS n_replicates,
       round(avg(rf), 9) AS rf_f1_mean, round(stddev_pop(rf), 9) AS rf_f1_sd,
       round(avg(lr), 9) AS lr_f1_mean, round(stddev_pop(lr), 9) AS lr_f1_sd,
       round(avg(best), 9) AS best_f1_mean, round(stddev_pop(best), 9) AS best_f1_sd,
       CASE WHEN rf_f1_mean > lr_f1_mean THEN 'RF' ELSE 'LR' END AS best_model
FROM replicate_scores JOIN feature_combinations USING (combination_id)
GROUP BY study_id, combination_id, combination
