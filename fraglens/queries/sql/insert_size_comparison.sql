-- uses: box_comparisons
SELECT * FROM box_comparisons WHERE feature IN ('insert_mean', 'insert_median', 'insert_stddev')
