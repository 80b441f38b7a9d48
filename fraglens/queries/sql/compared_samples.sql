-- uses: sheet_entries
SELECT sample_id, disease_status AS class_name FROM sheet_entries WHERE disease_status IN ('als', 'ctrl')
