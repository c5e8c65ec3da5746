-- uses: harmonize_reports, numeric_values
WITH report_years AS (
    SELECT form_version, folder_year, report, max(fyear) AS fyear
    FROM harmonize_reports
    WHERE fyear IS NOT NULL
    GROUP BY ALL
), agreed AS (
    SELECT form_version, folder_year, rpt_rec_num AS report, wksht_cd, line_num, clmn_num,
           min(amount) AS filed
    FROM numeric_values
    GROUP BY ALL
    HAVING count(DISTINCT amount) = 1
)
SELECT form_version, fyear, wksht_cd, line_num, clmn_num, count(*) AS reports, sum(filed) AS total
FROM agreed JOIN report_years USING (form_version, folder_year, report)
GROUP BY ALL
