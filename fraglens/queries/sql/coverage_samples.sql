-- uses: sheet_entries
SELECT sample_id, CASE WHEN disease_status = 'als' THEN 'als' ELSE 'ctrl' END AS class_name
FROM sheet_entries
WHERE disease_status IS DISTINCT FROM 'unknown'
