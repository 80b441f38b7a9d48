-- uses: fragments
SELECT sample_id, qname, rname, pos AS start_pos, pos + tlen AS end_pos,
       start_pos // 1000000 AS start_bin, end_pos // 1000000 AS end_bin,
       CASE WHEN pos <= 15569994 THEN 1 WHEN pos <= 31139988 THEN 2 ELSE 3 END AS region_no
FROM fragments
