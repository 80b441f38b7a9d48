-- uses: placed_combinations, replicate_metrics
WITH measured AS (
    SELECT study_id, combination,
           CASE model_name WHEN 'LR' THEN 'Logistic Regression' ELSE 'Random Forest' END AS classifier,
           unnest(['Accuracy', 'Precision', 'Sensitivity', 'F1-Score']) AS metric,
           unnest([accuracy, "precision", sensitivity, f1]) AS value
    FROM placed_combinations JOIN replicate_metrics USING (study_id, combination_id)
    WHERE place = 1 AND model_name IN ('LR', 'RF')
)
SELECT study_id, classifier, metric, combination, count(*)::INT AS n_replicates,
       round(avg(value), 9) AS metric_mean, round(stddev_pop(value), 9) AS metric_sd,
       rpad(metric || ':', 13, ' ') || round(metric_mean::DECIMAL(18, 9), 3) || ' ± '
           || round(metric_sd::DECIMAL(18, 9), 3) AS report_line
FROM measured
GROUP BY study_id, classifier, metric, combination
