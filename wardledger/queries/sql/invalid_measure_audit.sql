-- uses: numeric_values
SELECT form_version, folder_year, rpt_rec_num AS report, wksht_cd, line_num, clmn_num, itm_val_num,
       (form_version, wksht_cd, line_num, clmn_num) IN (
           SELECT (form_version, wksht_cd, line_num, clmn_num)
           FROM variable_map
           WHERE cell_source = 'numeric'
       ) AS mapped
FROM numeric_values
WHERE itm_val_num <> '' AND amount IS NULL
