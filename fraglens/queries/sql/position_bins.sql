-- uses: fragments
SELECT sample_id, pos // 1000000 AS bin_no, count(*) AS n FROM fragments GROUP BY ALL
