-- uses: scan_report_files
SELECT form_version, folder_year, rpt_rec_num AS report, delivered_on, line_id,
       prvdr_num AS provider_number, rpt_stus_cd AS status, fy_bgn_dt AS fy_start,
       fy_end_dt AS fy_end
FROM scan_report_files
QUALIFY row_number() OVER (
    PARTITION BY form_version, folder_year, rpt_rec_num ORDER BY delivered_on DESC, line_id DESC
) = 1
