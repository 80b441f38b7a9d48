-- uses: fragments, fragment_ends, call_strings, summary_layouts, sheet_entries
WITH contigs AS (
    SELECT contig AS rname, sum(bin_length) AS size FROM genome_bins GROUP BY ALL
), sizes AS (
    SELECT rname, sample_id, avg(tlen) AS insert_mean, median(tlen) AS insert_median, stddev_pop(tlen) AS insert_stddev,
           min(tlen) AS insert_min, max(tlen) AS insert_max, list(tlen ORDER BY tlen)[count(*) // 4] AS insert_q25,
           list(tlen ORDER BY tlen)[3 * count(*) // 4] AS insert_q75, count(*) AS n_fragments,
           count(*) FILTER (3 * pos < size) AS region1_count,
           count(*) FILTER (3 * pos >= size AND 3 * pos < 2 * size) AS region2_count,
           count(*) FILTER (3 * pos >= 2 * size) AS region3_count, count(*) AS total_fragments
    FROM fragments JOIN contigs USING (rname)
    GROUP BY ALL
), calls AS (
    SELECT rname, sample_id,
           coalesce(sum(methylated_cpg) / nullif(sum(cpg), 0), 0) AS cpg_meth_rate,
           coalesce(sum(methylated_chg) / nullif(sum(chg), 0), 0) AS chg_meth_rate,
           coalesce(sum(methylated_chh) / nullif(sum(chh), 0), 0) AS chh_meth_rate,
           coalesce(sum(methylated_cpg + methylated_chg + methylated_chh) / nullif(sum(cpg + chg + chh), 0), 0)
               AS overall_meth_rate,
           coalesce(sum(cpg), 0) AS total_cpg, coalesce(sum(chg), 0) AS total_chg, coalesce(sum(chh), 0) AS total_chh,
           count(calls) AS n_reads
    FROM (SELECT rname, sample_id FROM sizes) LEFT JOIN call_strings USING (rname, sample_id)
    GROUP BY ALL
), wide AS (
    SELECT rname, sample_id, COLUMNS(* EXCLUDE (rname, sample_id))::DOUBLE
    FROM (FROM sizes JOIN calls USING (rname, sample_id))
), motifs AS (
    SELECT *, n / sum(n) OVER (PARTITION BY rname, sample_id, side) AS share
    FROM (SELECT rname, sample_id, side, left(seq, 5) AS motif, count(*) AS n
          FROM fragment_ends WHERE length(seq) >= 5 GROUP BY ALL)
), kept AS (
    SELECT rname, side, motif, row_number() OVER (PARTITION BY rname, side ORDER BY sum(n) DESC, motif) AS place
    FROM motifs
    GROUP BY rname, side, motif
    QUALIFY place <= 30
), cells AS (
    SELECT rname, sample_id, feature, value, family_no, list_position(features, feature) AS place
    FROM (FROM wide UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (rname, sample_id)))))
    JOIN summary_layouts ON list_contains(features, feature)
    UNION ALL
    SELECT rname, sample_id, side || '_' || motif, coalesce(share, 0), CASE side WHEN 'start' THEN 3 ELSE 4 END, place
    FROM sizes JOIN kept USING (rname) LEFT JOIN motifs USING (rname, sample_id, side, motif)
)
SELECT rname AS contig, sample_id, feature,
       (row_number() OVER (PARTITION BY rname, sample_id ORDER BY family_no, place))::INT AS feature_no,
       value, disease_status
FROM cells LEFT JOIN sheet_entries USING (sample_id)
