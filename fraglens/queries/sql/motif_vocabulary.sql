-- uses: extract_end_motifs
WITH totals AS (
    SELECT side, motif, sum(n)::BIGINT AS n, count(DISTINCT sample_id) AS n_samples FROM extract_end_motifs GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY side) AS share,
       (row_number() OVER (PARTITION BY side ORDER BY n DESC, motif))::INT AS motif_rank,
       motif_rank <= 20 AS in_top20,
       count(*) OVER (PARTITION BY side) AS vocabulary_size
FROM totals
