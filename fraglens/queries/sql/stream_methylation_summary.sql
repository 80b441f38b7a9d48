-- uses: methylation_summary
SELECT * FROM methylation_summary
