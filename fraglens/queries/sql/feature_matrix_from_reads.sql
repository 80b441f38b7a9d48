-- uses: insert_size_summary, methylation_summary, position_summary, motif_vocabulary, summary_layouts, sheet_entries
WITH wide AS (
    SELECT sample_id, COLUMNS(* EXCLUDE (sample_id))::DOUBLE
    FROM (FROM insert_size_summary JOIN methylation_summary USING (sample_id) JOIN position_summary USING (sample_id))
), kept AS (
    SELECT side, motif, motif_rank, unnest((SELECT list(sample_id) FROM wide)) AS sample_id
    FROM motif_vocabulary
    WHERE in_top20
), shares AS (
    SELECT sample_id, side, motif, n / sum(n) OVER (PARTITION BY sample_id, side) AS share FROM extract_end_motifs
), cells AS (
    SELECT sample_id, feature, value, family_no, list_position(features, feature) AS place
    FROM (FROM wide UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (sample_id)))))
    JOIN summary_layouts ON list_contains(features, feature)
    UNION ALL
    SELECT sample_id, side || '_' || motif, coalesce(share, 0), CASE side WHEN 'start' THEN 3 ELSE 4 END, motif_rank
    FROM kept LEFT JOIN shares USING (sample_id, side, motif)
)
SELECT sample_id, feature, (row_number() OVER (PARTITION BY sample_id ORDER BY family_no, place))::INT AS feature_no,
       value, disease_status
FROM cells LEFT JOIN sheet_entries USING (sample_id)
