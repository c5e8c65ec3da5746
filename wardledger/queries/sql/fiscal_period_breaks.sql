-- uses: harmonize_reports
WITH periods AS (
    SELECT DISTINCT provider_number, fy_start, fy_end
    FROM harmonize_reports
    WHERE provider_number IS NOT NULL AND fy_start <= fy_end
), chained AS (
    SELECT *,
           lag(fy_end) OVER (PARTITION BY provider_number ORDER BY fy_end, fy_start) AS previous_end
    FROM periods
)
SELECT *, (fy_start - previous_end - 1)::INT AS gap_days,
       month(fy_end) <> month(previous_end) AS end_month_changed
FROM chained
WHERE gap_days <> 0 OR end_month_changed
