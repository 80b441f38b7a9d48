-- uses: feature_matrix_from_reads
SELECT feature AS subject, CASE WHEN disease_status IN ('als', 'ctrl') THEN disease_status END AS class_name, value
FROM feature_matrix_from_reads
