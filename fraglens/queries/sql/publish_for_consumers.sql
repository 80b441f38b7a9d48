-- uses: feature_matrix_from_reads, classification_report, best_combination
WITH sample_cells AS (
    SELECT sample_id AS row_key, feature_no + 1 AS column_no, regexp_replace(feature, '^insert_', '') AS column_name,
           NULL::VARCHAR AS text_value, value AS number_value
    FROM feature_matrix_from_reads
    UNION ALL
    SELECT sample_id, unnest([1, max(feature_no) + 2]), unnest(['sample_id', 'disease_status']),
           unnest([nullif(sample_id, ''), nullif(disease_status, '')]), NULL
    FROM feature_matrix_from_reads
    GROUP BY sample_id, disease_status
), metrics AS (
    SELECT study_id || '/' || classifier AS row_key, report.*, len(features) AS n_features,
           2 + 2 * list_position(['Accuracy', 'Precision', 'Sensitivity', 'F1-Score'], metric) AS column_no,
           replace(metric, '-Score', '') AS name
    FROM classification_report AS report JOIN best_combination USING (study_id)
), metric_cells AS (
    SELECT row_key, unnest([column_no, column_no + 1]), unnest([name || '_Mean', name || '_SD']), NULL,
           unnest([metric_mean, metric_sd])
    FROM metrics
    UNION
    SELECT row_key, unnest([1, 2, 3, 12]), unnest(['Classifier', 'Feature_Combination', 'N_Features', 'N_Replicates']),
           unnest([classifier, nullif(combination, '')]), unnest([NULL, NULL, n_features, n_replicates])
    FROM metrics
)
SELECT 'insert_size_summary' AS table_name, * FROM sample_cells WHERE column_no <= 9
UNION ALL SELECT 'all_features_combined', * FROM sample_cells
UNION ALL SELECT 'classification_results', * FROM metric_cells
