SELECT column_name AS feature, row_number() OVER () AS column_no,
       CASE WHEN column_no <= 8 THEN 'insert_size' WHEN column_no <= 16 THEN 'methylation'
            WHEN column_no <= 56 THEN 'motifs' WHEN column_no <= 59 THEN 'positions' END AS feature_group
FROM (DESCRIBE cohort_features)
WHERE column_name NOT IN ('sample_id', 'disease_status')
