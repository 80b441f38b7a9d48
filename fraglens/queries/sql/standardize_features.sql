-- uses: matrix_cells
WITH complete AS (
    SELECT * FROM matrix_cells QUALIFY bool_and(value IS NOT NULL) OVER (PARTITION BY sample_id)
), scaling AS (
    SELECT feature, avg(value) AS feature_mean,
           CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END AS feature_scale
    FROM complete
    GROUP BY feature
)
SELECT sample_id, feature, feature_mean, feature_scale,
       CASE WHEN abs(value - feature_mean) / feature_scale < 1e-9 THEN 0
            ELSE (value - feature_mean) / feature_scale END AS z
FROM complete JOIN scaling USING (feature)
