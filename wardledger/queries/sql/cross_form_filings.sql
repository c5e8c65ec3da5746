-- uses: harmonize_reports
SELECT provider_number, fyear,
       count(*) FILTER (form_version = 'v1996') AS reports_1996,
       count(*) FILTER (form_version = 'v2010') AS reports_2010,
       count(DISTINCT (form_version, fy_start, fy_end)) FILTER (fy_start IS NOT NULL)
           - count(DISTINCT (fy_start, fy_end)) FILTER (fy_start IS NOT NULL) AS shared_periods
FROM harmonize_reports
WHERE provider_number IS NOT NULL AND fyear IS NOT NULL
GROUP BY ALL
HAVING reports_1996 > 0 AND reports_2010 > 0
