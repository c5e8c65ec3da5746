-- uses: ruled_reports
SELECT provider_number, fyear,
       row_number() OVER (
           PARTITION BY provider_number, fyear
           ORDER BY form_version, folder_year, report, fy_end NULLS LAST, days NULLS LAST
       ) AS report_number,
       form_version, folder_year, report, total_reports, days, total_days, max_days, max_date, rule,
       CASE WHEN rule = 'weighted_average' THEN days / total_days END AS weight
FROM ruled_reports
