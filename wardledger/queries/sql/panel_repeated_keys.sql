-- uses: build_panel
SELECT provider_number, year, count(*) AS panel_rows,
       min(tot_charges) AS min_charges, max(tot_charges) AS max_charges
FROM build_panel
GROUP BY ALL
HAVING count(*) > 1
