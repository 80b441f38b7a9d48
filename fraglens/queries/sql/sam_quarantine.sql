-- uses: checked_sam_lines
SELECT file_name, line_no, reason, len(fields)::INT AS n_fields, line_text
FROM checked_sam_lines
WHERE reason IS NOT NULL
