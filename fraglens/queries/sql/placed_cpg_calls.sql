-- uses: call_strings
WITH parsed AS (
    -- How many characters and how many positions each operation uses up.
    SELECT sample_id, rname, pos, calls, regexp_extract_all(cigar, '[0-9]+[^0-9]') AS steps,
           [left(step, -1)::BIGINT * contains('M=XIS', right(step, 1))::INT FOR step IN steps] AS characters,
           [left(step, -1)::BIGINT * contains('M=XDN', right(step, 1))::INT FOR step IN steps] AS positions
    FROM call_strings
    WHERE cpg > 0 AND regexp_full_match(cigar, '(0*[1-9][0-9]*[MIDNSHP=X])+')
), operations AS (
    SELECT *, unnest(range(1, len(steps) + 1)) AS step_no FROM parsed WHERE list_sum(characters) = length(calls)
), aligned AS (
    SELECT *, unnest(range(least(characters[step_no], positions[step_no]))) AS before_end FROM operations
)
SELECT sample_id, rname, pos + list_sum(positions[:step_no])::BIGINT - 1 - before_end AS site_pos,
       calls[list_sum(characters[:step_no])::BIGINT - before_end] AS letter
FROM aligned
WHERE letter IN ('Z', 'z')
