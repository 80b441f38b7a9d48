-- uses: fragment_intervals
SELECT sample_id, count(*) FILTER (region_no = 1) AS region1_count, count(*) FILTER (region_no = 2) AS region2_count,
       count(*) FILTER (region_no = 3) AS region3_count, count(region_no) AS total_fragments
FROM (SELECT DISTINCT sample_id FROM alignments) LEFT JOIN fragment_intervals USING (sample_id)
GROUP BY sample_id
