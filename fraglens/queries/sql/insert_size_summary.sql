-- uses: fragments
SELECT sample_id, avg(tlen) AS insert_mean, median(tlen) AS insert_median, stddev_pop(tlen) AS insert_stddev,
       min(tlen) AS insert_min, max(tlen) AS insert_max,
       list(tlen ORDER BY tlen)[count(*) // 4] AS insert_q25,
       list(tlen ORDER BY tlen)[3 * count(*) // 4] AS insert_q75,
       count(*) AS n_fragments
FROM fragments
GROUP BY sample_id
