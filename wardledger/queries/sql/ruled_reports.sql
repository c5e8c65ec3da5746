-- Each report with its hospital-year's statistics and the strict rule that takes it.
-- uses: panel_input
WITH grouped AS (
    SELECT *,
           count(*) OVER w AS total_reports,
           if(count(days) OVER w = count(*) OVER w, sum(days) OVER w, NULL)::BIGINT AS total_days,
           if(count(days) OVER w = count(*) OVER w, max(days) OVER w, NULL) AS max_days,
           max(fy_end) OVER w AS max_date
    FROM (SELECT *, (fy_end - fy_start)::INT AS days FROM panel_input)
    WINDOW w AS (PARTITION BY provider_number, fyear)
), flagged AS (
    SELECT *, days = max_days AND days > 360 AND fy_end = max_date AS is_primary FROM grouped
)
SELECT *,
       CASE WHEN total_reports = 1 THEN 'unique reports'
            WHEN total_days IS NULL THEN 'undated'
            WHEN total_days < 370 THEN 'total for year'
            WHEN is_primary THEN 'primary report'
            WHEN bool_or(is_primary) OVER (PARTITION BY provider_number, fyear) THEN 'superseded'
            ELSE 'weighted_average' END AS rule
FROM flagged
