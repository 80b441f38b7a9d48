-- uses: stage_file_lines
WITH sided AS (
    SELECT *, last_value(
                  CASE WHEN contains(line, '=== START MOTIFS ===') THEN 'start'
                       WHEN contains(line, '=== END MOTIFS ===') THEN 'end' END IGNORE NULLS
              ) OVER (PARTITION BY file_name ORDER BY line_no) AS side
    FROM stage_file_lines
    WHERE ends_with(file_name, '_end_motifs.txt')
)
SELECT left(file_name, -length('_end_motifs.txt')) AS sample_id, side, tokens[2] AS motif,
       arg_max(tokens[1]::BIGINT, line_no) AS n
FROM sided
WHERE side IS NOT NULL AND len(tokens) = 2 AND regexp_full_match(tokens[1], '[0-9]{1,12}')
GROUP BY ALL
