-- uses: fragments
WITH depths AS (SELECT sample_id, count(*) AS depth FROM fragments GROUP BY ALL)
SELECT sample_id, region_id, region_name, count(*) AS n_overlapping,
       count(*) FILTER (pos BETWEEN start_pos AND end_pos - 1) AS n_starts, 1e6 * n_starts / depth AS starts_per_million
FROM fragments
JOIN depths USING (sample_id)
JOIN genome_regions ON rname = contig AND pos < end_pos AND pos + tlen > start_pos AND start_pos < end_pos
WHERE kind = 'gene'
GROUP BY sample_id, region_id, region_name, depth
