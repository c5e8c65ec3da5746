-- uses: build_panel, refresh_panel
WITH earlier AS (
    SELECT provider_number, year, count(*) AS size, sum(tot_charges) AS charges
    FROM build_panel
    GROUP BY ALL
), later AS (
    SELECT provider_number, year, count(*) AS size, sum(tot_charges) AS charges
    FROM refresh_panel
    GROUP BY ALL
)
SELECT coalesce(e.provider_number, l.provider_number) AS provider_number,
       coalesce(e.year, l.year) AS year,
       CASE WHEN e.size IS NULL THEN 'added'
            WHEN l.size IS NULL THEN 'removed'
            ELSE 'restated' END AS change,
       coalesce(e.size, 0) AS rows_before, coalesce(l.size, 0) AS rows_after,
       e.charges AS charges_before, l.charges AS charges_after
FROM earlier e
FULL JOIN later l
  ON e.provider_number IS NOT DISTINCT FROM l.provider_number AND e.year IS NOT DISTINCT FROM l.year
WHERE e.size IS DISTINCT FROM l.size
   OR (e.charges IS NULL) <> (l.charges IS NULL)
   OR abs(e.charges - l.charges) > 0.5
