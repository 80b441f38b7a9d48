-- uses: call_strings, fragments
WITH densities AS (
    SELECT rname, pos // 1000000 AS bin_no, 1000 * sum(cpg) / sum(length(calls)) AS cpg_per_kb
    FROM call_strings
    WHERE calls <> ''
    GROUP BY ALL
), windows AS (
    SELECT *, coalesce(cpg_per_kb, avg(cpg_per_kb) OVER (PARTITION BY rname)) AS density
    FROM (SELECT DISTINCT rname, pos // 1000000 AS bin_no FROM alignments WHERE flag & 2 <> 0)
    LEFT JOIN densities USING (rname, bin_no)
), counts AS (
    SELECT sample_id, rname, pos // 1000000 AS bin_no, count(*) AS n FROM fragments GROUP BY ALL
), cells AS (
    SELECT sample_id, rname, bin_no, coalesce(n, 0) AS n, cpg_per_kb, density
    FROM (SELECT DISTINCT sample_id, rname FROM counts)
    JOIN windows USING (rname)
    LEFT JOIN counts USING (sample_id, rname, bin_no)
), trends AS (
    SELECT sample_id, rname, avg(density) AS typical, avg(n) AS mean_n, sum(n) AS total_n,
           CASE WHEN count(DISTINCT cpg_per_kb) > 1 THEN regr_slope(n, density) ELSE 0 END AS slope
    FROM cells
    GROUP BY ALL
), lines AS (
    SELECT *, greatest(mean_n + slope * (density - typical), 0.05 * mean_n) AS line
    FROM cells JOIN trends USING (sample_id, rname)
)
SELECT sample_id, rname, bin_no, n, cpg_per_kb,
       total_n * line / sum(line) OVER (PARTITION BY sample_id, rname) AS expected_n, n / expected_n AS coverage_ratio
FROM lines
