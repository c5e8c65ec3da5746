-- uses: ruled_reports, build_panel
WITH filed AS (
    SELECT fyear, rule, count(*) AS reports, sum(tot_charges) AS report_charges
    FROM ruled_reports
    GROUP BY ALL
), resolved AS (
    SELECT year, source, count(*) AS size, sum(tot_charges) AS panel_charges
    FROM build_panel
    GROUP BY ALL
)
SELECT fyear, rule, reports, coalesce(size, 0) AS panel_rows, report_charges, panel_charges
FROM filed LEFT JOIN resolved ON fyear IS NOT DISTINCT FROM year AND rule = source
