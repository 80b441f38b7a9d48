-- uses: fragment_ends
WITH pairs AS (
    SELECT sample_id, max(tlen) AS size,
           left(arg_max(seq, tlen), 4) AS start_motif, left(arg_min(seq, tlen), 4) AS end_motif
    FROM (SELECT DISTINCT sample_id, qname, tlen, seq FROM fragment_ends WHERE flag & (256 | 2048) = 0)
    GROUP BY sample_id, qname
    HAVING count(*) = 2 AND sum(tlen) = 0 AND min(length(seq)) >= 4
)
SELECT start_motif, end_motif, count(*) AS n, count(DISTINCT sample_id) AS n_samples, avg(size) AS insert_mean,
       count(*) / (SELECT count(*) FROM pairs) AS share
FROM pairs
GROUP BY start_motif, end_motif
