-- uses: usable_predictions
SELECT study_id, combination_id, model_name, replicate_no,
       count(*) FILTER (actual AND predicted) AS tp, count(*) FILTER (NOT actual AND predicted) AS fp,
       count(*) FILTER (actual AND NOT predicted) AS fn, count(*) FILTER (NOT actual AND NOT predicted) AS tn,
       (tp + tn) / count(*) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS sensitivity, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM usable_predictions
GROUP BY study_id, combination_id, model_name, replicate_no
