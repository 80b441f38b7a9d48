-- uses: summary_layouts
WITH files AS (
    SELECT left(file_name, -length(ending)) AS sample_id, summary, features,
           string_split(rtrim(file_text, chr(13) || chr(10)), ' ') AS tokens,
           [CASE WHEN token = '' THEN 0
                 WHEN regexp_full_match(token, '[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?') THEN try_cast(token AS DOUBLE) END
            FOR token IN tokens[2:]] AS numbers
    FROM stage_files JOIN summary_layouts ON ends_with(file_name, ending)
)
SELECT sample_id, summary, unnest(features) AS feature, unnest(numbers) AS value
FROM files
WHERE tokens[1] = sample_id AND len(numbers) = len(features)
  AND len([number FOR number IN numbers IF isfinite(number)]) = len(features)
