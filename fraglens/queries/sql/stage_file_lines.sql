WITH lines AS (
    SELECT file_name, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT file_name, string_split(file_text, chr(10)) AS parts FROM stage_files)
)
SELECT *, regexp_extract_all(line, '[^ \t\r]+') AS tokens FROM lines
