-- uses: placed_cpg_calls
SELECT sample_id, region_id, kind, count(*) AS total_cpg, count(*) FILTER (letter = 'Z') AS n_methylated,
       count(DISTINCT site_pos) AS n_sites, n_methylated / total_cpg AS meth_rate
FROM placed_cpg_calls JOIN genome_regions ON rname = contig AND site_pos >= start_pos AND site_pos < end_pos
WHERE kind IN ('cpg_island', 'promoter', 'enhancer')
GROUP BY sample_id, region_id, kind
