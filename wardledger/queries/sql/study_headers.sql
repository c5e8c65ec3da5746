-- The headers in the study's year folders.
SELECT form_version, folder_year, rpt_rec_num AS report,
       nullif(prvdr_num, '') AS provider_number, nullif(npi, '') AS npi,
       nullif(fy_bgn_dt, '') AS fy_start, nullif(fy_end_dt, '') AS fy_end,
       nullif(proc_dt, '') AS date_processed, nullif(fi_creat_dt, '') AS date_created,
       nullif(rpt_stus_cd, '') AS status
FROM report_headers
WHERE (form_version = 'v1996' AND folder_year BETWEEN 1998 AND 2011)
   OR (form_version = 'v2010' AND folder_year BETWEEN 2010 AND 2017)
