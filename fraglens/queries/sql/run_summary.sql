-- uses: placed_combinations, replicate_metrics, combination_features
WITH headline AS (
    SELECT study_id,
           round(avg(accuracy), 9) AS accuracy_mean, round(stddev_pop(accuracy), 9) AS accuracy_sd,
           round(avg("precision"), 9) AS precision_mean, round(stddev_pop("precision"), 9) AS precision_sd,
           round(avg(sensitivity), 9) AS sensitivity_mean, round(stddev_pop(sensitivity), 9) AS sensitivity_sd,
           round(avg(f1), 9) AS f1_mean, round(stddev_pop(f1), 9) AS f1_sd
    FROM placed_combinations JOIN replicate_metrics USING (study_id, combination_id)
    WHERE place = 1 AND model_name = 'LR'
    GROUP BY study_id
), sizes AS (
    SELECT combination_id, count(*) AS n FROM combination_features GROUP BY ALL
)
SELECT study_id, place, combination_id, combination,
       CASE WHEN length(combination) > 20 THEN left(combination, 20) || '...' ELSE combination END AS short_name,
       coalesce(n, 0)::INT AS n_features, best_f1_mean, headline.* EXCLUDE (study_id)
FROM placed_combinations JOIN headline USING (study_id) LEFT JOIN sizes USING (combination_id)
WHERE place <= 3
