-- uses: study_headers, numeric_values
WITH charges AS (
    SELECT form_version, folder_year, rpt_rec_num AS report, amount AS tot_charges
    FROM numeric_values JOIN variable_map USING (form_version, wksht_cd, line_num, clmn_num)
    WHERE variable_name = 'tot_charges'
)
SELECT form_version, folder_year, report, provider_number, tot_charges
FROM study_headers LEFT JOIN charges USING (form_version, folder_year, report)
