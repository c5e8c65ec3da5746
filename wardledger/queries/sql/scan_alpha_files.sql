-- uses: parsed_lines
SELECT line_id, delivered_on, form_version, folder_year, fields[1]::BIGINT AS rpt_rec_num,
       fields[2] AS wksht_cd, fields[3] AS line_num, fields[4] AS clmn_num, fields[5] AS itm_val_num
FROM parsed_lines
WHERE kind = 'ALPHA' AND reason IS NULL
