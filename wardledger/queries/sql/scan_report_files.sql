-- uses: parsed_lines
SELECT line_id, delivered_on, form_version, folder_year, fields[1]::BIGINT AS rpt_rec_num,
       fields[2] AS prvdr_ctrl_type_cd, fields[3] AS prvdr_num, fields[4] AS npi,
       fields[5] AS rpt_stus_cd, fields[6] AS fy_bgn_dt, fields[7] AS fy_end_dt,
       fields[8] AS proc_dt, fields[9] AS initl_rpt_sw, fields[10] AS last_rpt_sw,
       fields[11] AS trnsmtl_num, fields[12] AS fi_num, fields[13] AS adr_vndr_cd,
       fields[14] AS fi_creat_dt, fields[15] AS util_cd, fields[16] AS npr_dt,
       fields[17] AS spec_ind, fields[18] AS fi_rcpt_dt
FROM parsed_lines
WHERE kind = 'RPT' AND reason IS NULL
