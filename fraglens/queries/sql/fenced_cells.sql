-- uses: matrix_cells
WITH quartiles AS (
    SELECT feature, class_name, quantile_cont(value, 0.25) AS q1, median(value) AS median,
           quantile_cont(value, 0.75) AS q3
    FROM matrix_cells
    GROUP BY ALL
)
SELECT *, q1 - 1.5 * (q3 - q1) AS fence_low, q3 + 1.5 * (q3 - q1) AS fence_high,
       CASE WHEN value < fence_low THEN 'low' WHEN value > fence_high THEN 'high' END AS direction
FROM matrix_cells JOIN quartiles USING (feature, class_name)
WHERE value IS NOT NULL
