-- uses: harmonize_reports
SELECT fyear, count(*) FILTER (filed > 1) AS duplicates
FROM (
    SELECT fyear, count(*) OVER (PARTITION BY provider_number, fyear) AS filed
    FROM harmonize_reports
)
WHERE fyear BETWEEN 2008 AND 2015
GROUP BY fyear
