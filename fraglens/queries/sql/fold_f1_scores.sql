-- uses: usable_predictions
WITH folds AS (
    SELECT study_id, combination_id, model_name, replicate_no, fold_no, count(*) AS n,
           coalesce(2 * count(*) FILTER (actual AND predicted) / nullif(sum(actual::INT + predicted::INT), 0), 0) AS f1
    FROM usable_predictions
    GROUP BY ALL
)
SELECT *, (count(*) OVER replicate)::INT AS n_folds, avg(f1) OVER replicate AS mean_fold_f1
FROM folds
WINDOW replicate AS (PARTITION BY study_id, combination_id, model_name, replicate_no)
