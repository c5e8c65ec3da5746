-- uses: trimmed_charges
SELECT year, count(*) AS n, min(log_charge) AS min_log_charge,
       median(log_charge) AS median_log_charge, max(log_charge) AS max_log_charge
FROM trimmed_charges
WHERE log_charge IS NOT NULL
GROUP BY year
