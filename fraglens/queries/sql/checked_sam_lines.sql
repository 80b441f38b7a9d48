WITH split AS (
    SELECT DISTINCT file_name, line_no, line_text, string_split(line_text, chr(9)) AS fields
    FROM sam_lines
    WHERE ends_with(file_name, '.sam') AND NOT starts_with(line_text, '@')
)
SELECT *,
       replace(left(file_name, -4), '.deduplicated.sorted_ds10mill_chr21', '') AS sample_id,
       [regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS INT) IS NOT NULL FOR field IN fields] AS is_integer,
       CASE WHEN line_text = '' THEN 'empty'
            WHEN len(fields) < 11 THEN 'too_few_fields'
            WHEN NOT is_integer[2] THEN 'bad_flag'
            WHEN NOT is_integer[4] THEN 'bad_pos'
            WHEN NOT is_integer[5] THEN 'bad_mapq'
            WHEN NOT is_integer[8] THEN 'bad_pnext'
            WHEN NOT is_integer[9] THEN 'bad_tlen' END AS reason
FROM split
