-- uses: fragment_ends
WITH names AS (
    SELECT sample_id,
           CASE WHEN count(*) > 2 THEN 'surplus'
                WHEN count(*) = 2 THEN CASE WHEN sum(tlen) = 0 THEN 'paired' ELSE 'mismatched' END
                ELSE min(side) END AS kind
    FROM fragment_ends
    GROUP BY sample_id, qname
)
SELECT sample_id, count(*) AS n_names, count(*) FILTER (kind = 'paired') AS n_paired,
       count(*) FILTER (kind = 'start') AS n_left_only, count(*) FILTER (kind = 'end') AS n_right_only,
       count(*) FILTER (kind = 'mismatched') AS n_mismatched, count(*) FILTER (kind = 'surplus') AS n_surplus,
       n_paired = n_names AS all_paired
FROM names
GROUP BY sample_id
