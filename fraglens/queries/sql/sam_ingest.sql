-- uses: checked_sam_lines
SELECT file_name, line_no, sample_id, fields[1] AS qname, fields[2]::INT AS flag, fields[3] AS rname,
       fields[4]::BIGINT AS pos, fields[5]::INT AS mapq, fields[6] AS cigar, fields[7] AS rnext,
       fields[8]::BIGINT AS pnext, fields[9]::INT AS tlen, fields[10] AS seq, fields[11] AS qual, fields[12:] AS tags
FROM checked_sam_lines
WHERE reason IS NULL
