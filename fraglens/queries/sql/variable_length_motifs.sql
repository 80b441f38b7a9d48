-- uses: fragment_ends
WITH ends AS (
    SELECT *, unnest(range(2, 7))::INT AS k FROM fragment_ends
), counts AS (
    SELECT sample_id, k, side, left(seq, k) AS motif, count(*) AS n,
           count(*) FILTER (
               length(qual) >= k AND list_min([unicode(qual[place]) FOR place IN range(1, k + 1)]) >= 53
           ) AS n_high_quality
    FROM ends
    WHERE length(seq) >= k
    GROUP BY sample_id, k, side, motif
)
SELECT *, n / sum(n) OVER (PARTITION BY sample_id, k, side) AS frequency FROM counts
