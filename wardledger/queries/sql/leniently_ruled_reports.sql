-- Each report of a known provider and year, with the lenient rule that takes it.
-- uses: harmonize_reports
SELECT *, coalesce(sum(days) OVER w, 0)::BIGINT AS total_days,
       CASE WHEN count(*) OVER w = 1 THEN 'unique reports'
            WHEN total_days < 370 THEN 'total for year'
            WHEN days = max(days) OVER w AND days > 360 AND fy_end = max(fy_end) OVER w
            THEN 'primary report'
            ELSE 'weighted_average' END AS rule
FROM (SELECT *, (fy_end - fy_start)::INT AS days FROM harmonize_reports)
WHERE provider_number IS NOT NULL AND fyear IS NOT NULL
WINDOW w AS (PARTITION BY provider_number, fyear)
