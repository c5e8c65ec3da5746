-- uses: ruled_reports
SELECT provider_number, fyear, form_version, folder_year, report, days, total_days,
       days / total_days AS weight
FROM ruled_reports
WHERE rule = 'weighted_average'
