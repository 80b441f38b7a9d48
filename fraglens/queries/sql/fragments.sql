SELECT * FROM alignments WHERE flag & 2 <> 0 AND tlen > 0
