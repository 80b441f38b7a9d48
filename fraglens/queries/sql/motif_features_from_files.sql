-- uses: motif_file_counts
WITH kept AS (
    SELECT side, motif, (row_number() OVER (PARTITION BY side ORDER BY sum(n) DESC, motif))::INT AS motif_rank
    FROM motif_file_counts
    GROUP BY side, motif
    QUALIFY motif_rank <= 20
), samples AS (
    SELECT list(left(file_name, -length('_end_motifs.txt')))
    FROM stage_files
    WHERE ends_with(file_name, '_end_motifs.txt')
), totals AS (
    SELECT sample_id, side, sum(n) AS total FROM motif_file_counts GROUP BY ALL
)
SELECT sample_id, side || '_' || motif AS feature, motif_rank, coalesce(n / nullif(total, 0), 0) AS frequency
FROM (SELECT *, unnest((FROM samples)) AS sample_id FROM kept)
LEFT JOIN motif_file_counts USING (sample_id, side, motif)
LEFT JOIN totals USING (sample_id, side)
