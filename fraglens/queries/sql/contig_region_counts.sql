-- uses: sam_ingest
WITH headers AS (
    SELECT file_name, line_no, string_split(line_text, chr(9)) AS fields,
           [field[4:] FOR field IN fields IF starts_with(field, 'SN:')][1] AS rname,
           [field[4:] FOR field IN fields IF starts_with(field, 'LN:')][1] AS declared
    FROM sam_lines
    WHERE fields[1] = '@SQ'
), lengths AS (
    SELECT file_name, rname, arg_min(declared::BIGINT, line_no) AS bases
    FROM headers
    WHERE regexp_full_match(declared, '[0-9]{1,10}') AND try_cast(declared AS BIGINT) > 0
    GROUP BY ALL
)
SELECT sample_id, rname,
       count(*) FILTER (3 * pos < bases) AS region1_count,
       count(*) FILTER (3 * pos >= bases AND 3 * pos < 2 * bases) AS region2_count,
       count(*) FILTER (3 * pos >= 2 * bases) AS region3_count,
       count(*) FILTER (bases IS NULL) AS n_no_length,
       count(*) AS total_fragments
FROM sam_ingest LEFT JOIN lengths USING (file_name, rname)
WHERE flag & 2 <> 0 AND tlen > 0
GROUP BY ALL
