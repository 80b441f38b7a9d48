-- uses: collect_stage_summaries, motif_features_from_files, sheet_entries
WITH cells AS (
    SELECT sample_id, feature, value, family_no, list_position(features, feature) AS place
    FROM collect_stage_summaries JOIN summary_layouts USING (summary)
    UNION ALL
    SELECT sample_id, feature, frequency, CASE WHEN starts_with(feature, 'start_') THEN 3 ELSE 4 END, motif_rank
    FROM motif_features_from_files
), kept AS (
    SELECT sample_id
    FROM collect_stage_summaries JOIN stage_files ON file_name = sample_id || '_end_motifs.txt'
    GROUP BY sample_id
    HAVING count(DISTINCT summary) = 3
)
SELECT sample_id, feature, (row_number() OVER (PARTITION BY sample_id ORDER BY family_no, place))::INT AS feature_no,
       value, disease_status
FROM cells JOIN kept USING (sample_id) LEFT JOIN sheet_entries USING (sample_id)
