-- uses: harmonize_reports
SELECT fyear, count(*) AS reports FROM harmonize_reports GROUP BY fyear
