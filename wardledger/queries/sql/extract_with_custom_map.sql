-- uses: study_headers, numeric_values
WITH agreed AS (
    SELECT form_version, folder_year, rpt_rec_num AS report, line_num,
           CASE WHEN count(DISTINCT amount) = 1 THEN min(amount) END AS amount
    FROM numeric_values
    WHERE wksht_cd = 'G000000' AND clmn_num = if(form_version = 'v1996', '0100', '00100')
    GROUP BY ALL
), balance_sheet AS (
    SELECT form_version, folder_year, report,
           max(amount) FILTER (line_num = '00100') AS line_01,
           max(amount) FILTER (line_num = '00200') AS line_02,
           max(amount) FILTER (line_num = '00300') AS line_03,
           max(amount) FILTER (line_num = '00400') AS line_04,
           max(amount) FILTER (line_num = '00500') AS line_05,
           max(amount) FILTER (line_num = '00600') AS line_06,
           max(amount) FILTER (line_num = '00700') AS line_07,
           max(amount) FILTER (line_num = '00800') AS line_08,
           max(amount) FILTER (line_num = '00900') AS line_09,
           max(amount) FILTER (line_num = '01000') AS line_10
    FROM agreed
    GROUP BY ALL
)
SELECT * EXCLUDE (npi, fy_start, fy_end, date_processed, date_created, status)
FROM study_headers LEFT JOIN balance_sheet USING (form_version, folder_year, report)
