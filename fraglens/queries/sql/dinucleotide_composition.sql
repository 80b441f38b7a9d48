WITH reads AS (
    SELECT sample_id, translate(seq, 'acgt', 'ACGT') AS bases FROM alignments WHERE flag & 2 <> 0
), samples AS (
    SELECT sample_id,
           sum(len(regexp_extract_all(bases, '[CG]'))) / sum(len(regexp_extract_all(bases, '[ACGT]'))) AS gc_share
    FROM reads
    WHERE regexp_matches(bases, '[ACGT]')
    GROUP BY ALL
), grid AS (
    SELECT *, unnest(string_split('AA AC AG AT CA CC CG CT GA GC GG GT TA TC TG TT', ' ')) AS dinucleotide FROM samples
), seen AS (
    SELECT sample_id, unnest([substr(bases, place, 2) FOR place IN range(1, length(bases))]) AS dinucleotide FROM reads
), counts AS (
    SELECT sample_id, dinucleotide, gc_share, count(seen.sample_id) AS n
    FROM grid LEFT JOIN seen USING (sample_id, dinucleotide)
    GROUP BY ALL
)
SELECT sample_id, dinucleotide, n, coalesce(n / nullif(sum(n) OVER (PARTITION BY sample_id), 0), 0) AS frequency,
       gc_share
FROM counts
