-- uses: parsed_lines
SELECT line_id, delivered_on, form_version, folder_year, fields[1]::BIGINT AS rpt_rec_num,
       fields[2] AS wksht_cd, fields[3] AS line_num, fields[4] AS clmn_num,
       CASE WHEN regexp_full_match(fields[5],
                                   ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(TRY_CAST(trim(fields[5]) AS DOUBLE))
            THEN TRY_CAST(trim(fields[5]) AS DOUBLE) END AS itm_val_num
FROM parsed_lines
WHERE kind = 'NMRC' AND reason IS NULL
