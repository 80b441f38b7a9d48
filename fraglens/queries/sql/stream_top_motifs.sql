-- uses: motif_vocabulary
SELECT side, motif, motif_rank, n, share FROM motif_vocabulary WHERE in_top20
