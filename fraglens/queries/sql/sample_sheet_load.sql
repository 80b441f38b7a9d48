-- uses: sheet_entries
SELECT sample_id, disease_status, label, age, tissue, site, note, n_rows,
       EXISTS (
           SELECT 1 FROM sample_sheet AS other
           WHERE other.run = entry.sample_id AND other.disease_status IS DISTINCT FROM entry.disease_status
       ) AS conflicting
FROM sheet_entries AS entry
