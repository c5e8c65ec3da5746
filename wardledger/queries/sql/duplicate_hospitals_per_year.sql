-- uses: harmonize_reports
SELECT fyear, count(*) FILTER (filed > 1) AS hospitals
FROM (SELECT provider_number, fyear, count(*) AS filed FROM harmonize_reports GROUP BY ALL)
WHERE provider_number IS NOT NULL AND fyear BETWEEN 2008 AND 2015
GROUP BY fyear
