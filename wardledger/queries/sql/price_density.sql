-- uses: priced_panel
WITH shapes AS (
    SELECT year, min(price) AS low, max(price) AS high,
           stddev_samp(price) * pow(count(price), -0.2) AS bandwidth
    FROM priced_panel
    GROUP BY year
    HAVING count(DISTINCT price) > 1
), grid AS (
    SELECT *, low + point * (high - low) / 99 AS grid_value
    FROM (SELECT *, unnest(range(100))::INT AS point FROM shapes)
), estimates AS (
    SELECT year, point, grid_value,
           avg(exp(-pow((grid_value - price) / bandwidth, 2) / 2) / sqrt(2 * pi()) / bandwidth)
               AS estimate
    FROM grid JOIN priced_panel USING (year)
    GROUP BY ALL
)
SELECT year, point, grid_value, if(estimate < 1e-30, 0, estimate) AS density FROM estimates
