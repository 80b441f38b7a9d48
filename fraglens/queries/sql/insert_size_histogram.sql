-- uses: fragments
WITH counts AS (SELECT sample_id, tlen AS insert_size, count(*) AS n FROM fragments GROUP BY ALL)
SELECT *, (sum(n) OVER (PARTITION BY sample_id ORDER BY insert_size))::BIGINT AS cumulative_n,
       n / sum(n) OVER (PARTITION BY sample_id) AS share,
       cumulative_n / sum(n) OVER (PARTITION BY sample_id) AS cumulative_share
FROM counts
