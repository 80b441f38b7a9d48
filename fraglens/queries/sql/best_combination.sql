-- uses: placed_combinations, combination_features
WITH lists AS (
    SELECT combination_id, list(feature ORDER BY feature_no) AS listed FROM combination_features GROUP BY ALL
)
SELECT study_id, combination_id, combination, coalesce(listed, []) AS features, best_f1_mean AS f1_score_mean,
       n_replicates
FROM placed_combinations LEFT JOIN lists USING (combination_id)
WHERE place = 1
