WITH fields AS (
    SELECT *, unnest(['fy_bgn_dt', 'fy_end_dt', 'proc_dt', 'fi_creat_dt']) AS field,
           unnest([fy_bgn_dt, fy_end_dt, proc_dt, fi_creat_dt]) AS raw_text
    FROM (SELECT *, row_number() OVER () AS header FROM report_headers)
), dated AS (
    SELECT *,
           CASE WHEN raw_text SIMILAR TO '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'
                 AND raw_text NOT LIKE '%/0000'
                THEN try_strptime(raw_text, '%m/%d/%Y') END AS parsed
    FROM fields
), judged AS (
    SELECT *,
           CASE WHEN coalesce(raw_text, '') = '' THEN 'missing'
                WHEN parsed IS NULL THEN 'invalid'
                WHEN field = 'fy_end_dt'
                 AND parsed < max(parsed) FILTER (field = 'fy_bgn_dt') OVER (PARTITION BY header)
                THEN 'reversed' END AS problem
    FROM dated
)
SELECT form_version, folder_year, rpt_rec_num AS report, field, problem, raw_text
FROM judged
WHERE problem IS NOT NULL
