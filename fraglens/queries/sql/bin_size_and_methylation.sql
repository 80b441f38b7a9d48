-- uses: call_strings
WITH sizes AS (
    SELECT sample_id, rname, pos // 1000000 AS bin_no, count(*) FILTER (tlen > 0) AS n_fragments,
           avg(tlen) FILTER (tlen > 0) AS insert_mean, median(tlen) FILTER (tlen > 0) AS insert_median
    FROM alignments
    WHERE flag & 2 <> 0
    GROUP BY ALL
), levels AS (
    SELECT sample_id, rname, pos // 1000000 AS bin_no, sum(cpg) AS total, sum(methylated_cpg) AS methylated
    FROM call_strings
    GROUP BY ALL
)
SELECT sizes.*, coalesce(total, 0)::BIGINT AS total_cpg, coalesce(methylated / nullif(total, 0), 0) AS cpg_meth_rate
FROM sizes LEFT JOIN levels USING (sample_id, rname, bin_no)
