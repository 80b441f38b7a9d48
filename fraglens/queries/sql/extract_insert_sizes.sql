-- uses: fragments
SELECT sample_id, tlen AS insert_size FROM fragments
