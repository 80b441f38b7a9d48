-- uses: stage_file_lines
SELECT left(file_name, -length('_position_bins.txt')) AS sample_id, tokens[1]::BIGINT AS bin_no, tokens[2]::BIGINT AS n
FROM stage_file_lines
WHERE ends_with(file_name, '_position_bins.txt') AND len(tokens) = 2
  AND regexp_full_match(tokens[1], '[0-9]{1,4}') AND regexp_full_match(tokens[2], '[0-9]{1,12}')
