-- uses: trimmed_charges
WITH shapes AS (
    SELECT year, min(log_charge) AS low, max(log_charge) AS high,
           stddev_samp(log_charge) * pow(count(log_charge), -0.2) AS bandwidth
    FROM trimmed_charges
    GROUP BY year
    HAVING count(DISTINCT log_charge) > 1
), grid AS (
    SELECT *, low + point * (high - low) / 99 AS grid_value
    FROM (SELECT *, unnest(range(100))::INT AS point FROM shapes)
), estimates AS (
    SELECT year, point, grid_value,
           avg(exp(-pow((grid_value - log_charge) / bandwidth, 2) / 2) / sqrt(2 * pi()) / bandwidth)
               AS estimate
    FROM grid JOIN trimmed_charges USING (year)
    GROUP BY ALL
)
SELECT year, point, grid_value, if(estimate < 1e-30, 0, estimate) AS density FROM estimates
