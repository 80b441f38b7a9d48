WITH lines AS (
    SELECT doc_id, line_no, raw, trim(raw, ' ' || chr(9) || chr(13)) AS line, row_number() OVER (ORDER BY doc_id, line_no) AS turn
    FROM (
        SELECT doc_id, unnest(parts) AS raw, generate_subscripts(parts, 1) - 1 AS line_no
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
    )
), firsts AS (
    SELECT line, length(line) AS size, min(turn) AS turn FROM lines WHERE line <> '' GROUP BY line
), near_repeats AS (
    -- One edit leaves a common start and a common end that cover all but one character of the longer line.
    SELECT greatest(longer.turn, shorter.turn) AS turn
    FROM firsts AS longer JOIN firsts AS shorter ON shorter.size BETWEEN longer.size - 1 AND longer.size
    WHERE shorter.size >= 10 AND longer.turn <> shorter.turn AND CASE
        WHEN left(longer.line, 4) = left(shorter.line, 4) OR right(longer.line, 4) = right(shorter.line, 4)
        THEN len(list_filter(range(longer.size), lambda n: left(longer.line, n) = left(shorter.line, n)
            AND right(longer.line, longer.size - n - 1) = right(shorter.line, longer.size - n - 1))) > 0
    END
), judged AS (
    SELECT *, line = '' OR turn IN (SELECT turn FROM firsts EXCEPT SELECT turn FROM near_repeats) AS stays FROM lines
)
SELECT
    doc_id,
    CASE WHEN count(raw) > 0 THEN coalesce(string_agg(raw, chr(10) ORDER BY line_no) FILTER (stays), '') END AS text,
    coalesce(list(line_no::INT ORDER BY line_no) FILTER (NOT stays), []) AS removed_lines
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
