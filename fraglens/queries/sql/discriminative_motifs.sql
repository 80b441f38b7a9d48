-- uses: matrix_cells, matrix_columns
WITH means AS (
    SELECT feature, avg(value) FILTER (class_name = 'als') AS als_mean,
           avg(value) FILTER (class_name = 'ctrl') AS ctrl_mean, abs(als_mean - ctrl_mean) AS abs_difference
    FROM matrix_cells
    WHERE regexp_matches(feature, '^(start|end)_')
    GROUP BY feature
)
SELECT feature, replace(replace(feature, 'start_', 'S:'), 'end_', 'E:') AS display_name,
       (row_number() OVER (ORDER BY abs_difference DESC, column_no))::INT AS motif_rank,
       als_mean, ctrl_mean, abs_difference
FROM means JOIN matrix_columns USING (feature)
WHERE abs_difference IS NOT NULL
QUALIFY motif_rank <= 10
