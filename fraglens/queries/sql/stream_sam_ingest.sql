-- uses: checked_sam_lines, sam_ingest
SELECT file_name, sample_id, count(flag) AS n_records, count(reason) AS n_rejected,
       count(*) FILTER (flag & 2 <> 0 AND tlen > 0) AS n_fragments,
       coalesce(sum(tlen) FILTER (flag & 2 <> 0 AND tlen > 0), 0)::BIGINT AS tlen_sum
FROM checked_sam_lines LEFT JOIN sam_ingest USING (file_name, line_no, sample_id)
GROUP BY ALL
