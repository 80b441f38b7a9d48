-- uses: matrix_cells, matrix_columns
SELECT sample_id, feature, feature_group,
       array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(feature, '_')], ' ') AS display_name,
       disease_status, value,
       CASE WHEN class_name IS NOT NULL THEN avg(value) OVER (PARTITION BY feature, class_name) END AS class_mean
FROM matrix_cells JOIN matrix_columns USING (feature)
