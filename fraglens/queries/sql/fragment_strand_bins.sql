-- uses: fragments
SELECT sample_id, rname, pos // 1000000 AS bin_no,
       count(*) FILTER (flag & (16 | 64 | 128) IN (64, 16 | 128)) AS n_forward,
       count(*) FILTER (flag & (16 | 64 | 128) IN (128, 16 | 64)) AS n_reverse,
       count(*) - n_forward - n_reverse AS n_unknown,
       n_forward / nullif(n_forward + n_reverse, 0) AS forward_share
FROM fragments
GROUP BY sample_id, rname, bin_no
