-- uses: extract_v1996, extract_v2010, build_panel, analysis_sample, ate_table
SELECT 'extract_v1996' AS stage, count(*) AS row_count, sum(tot_charges) AS control_total
FROM extract_v1996
UNION ALL
SELECT 'extract_v2010', count(*), sum(tot_charges) FROM extract_v2010
UNION ALL
SELECT 'build_panel', count(*), sum(tot_charges) FROM build_panel
UNION ALL
SELECT 'analysis_sample', count(*), sum(price) FROM analysis_sample
UNION ALL
SELECT 'ate_table', count(*), sum(ate) FROM ate_table
