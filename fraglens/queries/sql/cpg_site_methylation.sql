-- uses: placed_cpg_calls
SELECT rname, site_pos, count(*) FILTER (letter = 'Z') AS n_methylated,
       count(*) FILTER (letter = 'z') AS n_unmethylated, count(DISTINCT sample_id) AS n_samples,
       n_methylated / count(*) AS meth_rate
FROM placed_cpg_calls
GROUP BY rname, site_pos
