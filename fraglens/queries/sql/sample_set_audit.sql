-- uses: sheet_entries
WITH ids AS (
    SELECT sample_id FROM sheet_entries
    UNION
    SELECT regexp_replace(file_name, '_(insert_stats|methylation|end_motifs|position_stats)\.txt$', '') AS stem
    FROM stage_files
    WHERE stem <> file_name
), checked AS (
    SELECT sample_id, disease_status, row_id IS NOT NULL AS in_sheet,
           sample_id || '_insert_stats.txt' IN (SELECT file_name FROM stage_files) AS has_insert,
           sample_id || '_methylation.txt' IN (SELECT file_name FROM stage_files) AS has_methylation,
           sample_id || '_end_motifs.txt' IN (SELECT file_name FROM stage_files) AS has_motifs,
           sample_id || '_position_stats.txt' IN (SELECT file_name FROM stage_files) AS has_positions,
           translate(regexp_replace(trim(sample_id, ' '), '\.[0-9]+$', ''),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS spelling
    FROM ids LEFT JOIN sheet_entries USING (sample_id)
)
SELECT sample_id, has_insert, has_methylation, has_motifs, has_positions, in_sheet,
       CASE WHEN NOT (has_insert OR has_methylation OR has_motifs OR has_positions) THEN 'no_files'
            WHEN NOT (has_insert AND has_methylation AND has_motifs AND has_positions) THEN 'incomplete'
            WHEN NOT in_sheet THEN 'not_in_sheet'
            WHEN disease_status IN ('als', 'ctrl') THEN 'ok'
            ELSE 'bad_status' END AS verdict,
       CASE WHEN NOT in_sheet THEN min(sample_id) FILTER (in_sheet) OVER (PARTITION BY spelling) END AS similar_run
FROM checked
