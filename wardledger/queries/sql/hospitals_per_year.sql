-- uses: panel_snapshot_years
SELECT year, count(*) AS hosp_count FROM panel_snapshot_years GROUP BY year
