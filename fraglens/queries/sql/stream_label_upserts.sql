-- uses: sheet_entries
SELECT sample_id, row_id, disease_status, label, n_rows FROM sheet_entries
