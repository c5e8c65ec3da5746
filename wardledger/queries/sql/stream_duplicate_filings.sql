-- uses: ruled_reports
SELECT DISTINCT provider_number, fyear, total_reports, total_days, max_date AS last_end
FROM ruled_reports
WHERE provider_number IS NOT NULL AND fyear IS NOT NULL AND total_reports > 1
