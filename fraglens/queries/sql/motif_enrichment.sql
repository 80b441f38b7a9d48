-- uses: fragment_ends, motif_vocabulary
WITH runs AS (
    SELECT side, unnest([substr(seq, place, 4) FOR place IN range(1, length(seq) - 2)]) AS motif FROM fragment_ends
), background AS (
    SELECT side, motif, count(*) AS background_n, count(*) / sum(count(*)) OVER (PARTITION BY side) AS background_share
    FROM runs
    GROUP BY side, motif
)
SELECT side, motif, n, background_n, share, background_share, share / background_share AS enrichment
FROM motif_vocabulary JOIN background USING (side, motif)
