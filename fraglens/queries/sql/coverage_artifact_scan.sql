-- uses: bin_file_counts
WITH counts AS (
    SELECT sample_id, bin_no, sum(n)::BIGINT AS n FROM bin_file_counts GROUP BY ALL HAVING sum(n) > 0
), cells AS (
    SELECT sample_id, total_fragments, bin_no, coalesce(n, 0) AS observed, share * total_fragments AS expected,
           (observed - expected) / sqrt(expected) AS signed, if(abs(signed) < 1e-6, 0, signed) AS residual
    FROM (SELECT sample_id, sum(n)::BIGINT AS total_fragments, unnest((SELECT list(DISTINCT bin_no) FROM counts)) AS bin_no
          FROM counts GROUP BY sample_id)
    JOIN (SELECT bin_no, sum(n) / sum(sum(n)) OVER () AS share FROM counts GROUP BY bin_no) USING (bin_no)
    LEFT JOIN counts USING (sample_id, bin_no)
)
SELECT sample_id, total_fragments, avg(residual * residual) OVER (PARTITION BY sample_id) AS dispersion,
       bin_no AS worst_bin, observed AS worst_n, expected AS worst_expected, residual AS worst_residual
FROM cells
QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY round(abs(residual), 6) DESC, bin_no) = 1
