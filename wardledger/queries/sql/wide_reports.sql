-- Each header of the study with its variables.
-- uses: study_headers, report_measures
WITH agreed AS (
    SELECT form_version, folder_year, rpt_rec_num AS report, variable_name,
           CASE WHEN count(DISTINCT itm_val_num) = 1 THEN min(itm_val_num) END AS content
    FROM alpha_cells JOIN variable_map USING (form_version, wksht_cd, line_num, clmn_num)
    WHERE cell_source = 'alpha' AND itm_val_num <> ''
    GROUP BY ALL
), addresses AS (
    SELECT form_version, folder_year, report,
           max(content) FILTER (variable_name = 'street') AS street,
           max(content) FILTER (variable_name = 'city') AS city,
           max(content) FILTER (variable_name = 'state') AS state,
           max(content) FILTER (variable_name = 'zip') AS zip,
           max(content) FILTER (variable_name = 'county') AS county
    FROM agreed
    GROUP BY ALL
)
SELECT *
FROM study_headers
LEFT JOIN report_measures USING (form_version, folder_year, report)
LEFT JOIN addresses USING (form_version, folder_year, report)
