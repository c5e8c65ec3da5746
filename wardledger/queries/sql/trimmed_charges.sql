-- uses: panel_snapshot_years
WITH sorted AS (
    SELECT year, list(tot_charges ORDER BY tot_charges) AS v,
           count(*) - 1 AS low, 99 * (count(*) - 1) AS high
    FROM panel_snapshot_years
    WHERE tot_charges IS NOT NULL
    GROUP BY year
), cuts AS (
    -- `low` and `high` are positions in hundredths, so that a cut on a value is exactly that value.
    SELECT year,
           v[low // 100 + 1]
               + (v[(low + 99) // 100 + 1] - v[low // 100 + 1]) * (low % 100) / 100
               AS tot_charges_low,
           v[high // 100 + 1]
               + (v[(high + 99) // 100 + 1] - v[high // 100 + 1]) * (high % 100) / 100
               AS tot_charges_high
    FROM sorted
)
SELECT provider_number, year, tot_charges, tot_charges_low, tot_charges_high,
       CASE WHEN tot_charges > 0 THEN ln(tot_charges) END AS log_charge
FROM panel_snapshot_years JOIN cuts USING (year)
WHERE tot_charges > tot_charges_low AND tot_charges < tot_charges_high
