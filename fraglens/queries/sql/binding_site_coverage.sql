-- uses: fragments, compared_samples
WITH labelled AS (
    SELECT class_name, rname, pos + tlen // 2 AS midpoint, count(*) OVER (PARTITION BY class_name) AS depth
    FROM fragments JOIN compared_samples USING (sample_id)
), pairs AS (
    SELECT region_name AS factor, class_name, depth,
           (midpoint - (start_pos + end_pos) // 2) * CASE WHEN strand = '-' THEN -1 ELSE 1 END AS distance
    FROM labelled JOIN genome_regions ON rname = contig
    WHERE kind = 'binding_site' AND region_name IS NOT NULL
)
SELECT factor, class_name, (10 * floor(distance / 10))::INT AS offset_start, count(*) AS n,
       1e6 * n / depth AS per_million
FROM pairs
WHERE distance BETWEEN -1000 AND 999
GROUP BY factor, class_name, offset_start, depth
