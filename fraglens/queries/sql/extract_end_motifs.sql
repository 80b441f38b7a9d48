-- uses: fragment_ends
WITH counts AS (
    SELECT sample_id, side, left(seq, 4) AS motif, count(*) AS n FROM fragment_ends WHERE length(seq) >= 4 GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY sample_id, side ORDER BY n DESC, motif DESC))::INT AS motif_rank
FROM counts
