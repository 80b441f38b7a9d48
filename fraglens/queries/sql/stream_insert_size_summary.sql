-- uses: insert_size_summary
SELECT * FROM insert_size_summary
