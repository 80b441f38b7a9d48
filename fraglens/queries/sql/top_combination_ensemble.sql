-- uses: placed_combinations, usable_predictions
WITH votes AS (
    SELECT study_id, replicate_no, sample_id, bool_or(actual) AS is_case, avg(predicted::INT) AS support
    FROM usable_predictions JOIN placed_combinations USING (study_id, combination_id)
    WHERE place <= 4 AND model_name = best_model
    GROUP BY ALL
)
SELECT study_id, replicate_no, count(*) AS n_samples, count(*) FILTER (support = 0.5) AS n_tied,
       avg((is_case = (support > 0.5))::INT) AS accuracy,
       coalesce(2 * count_if(is_case AND support > 0.5) / nullif(sum(is_case::INT + (support > 0.5)::INT), 0), 0)
           AS f1
FROM votes
GROUP BY ALL
