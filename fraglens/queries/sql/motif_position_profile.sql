-- uses: fragment_ends, motif_vocabulary
WITH runs AS (
    SELECT side, unnest(range(length(seq) - 3))::INT AS read_offset, seq FROM fragment_ends
), counts AS (
    SELECT side, substr(seq, read_offset + 1, 4) AS motif, read_offset, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY side, read_offset) AS share
    FROM runs
    GROUP BY side, motif, read_offset
)
SELECT side, motif, motif_rank, read_offset, counts.n, counts.share
FROM counts JOIN motif_vocabulary USING (side, motif)
WHERE in_top20
