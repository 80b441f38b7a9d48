-- uses: fragment_ends
SELECT side, left(seq, 8) AS motif, count(*) AS n_estimate,
       (sum(count(*)) OVER (PARTITION BY side))::BIGINT AS side_total
FROM fragment_ends
WHERE length(seq) >= 8
GROUP BY side, motif
QUALIFY 2000 * n_estimate >= side_total
