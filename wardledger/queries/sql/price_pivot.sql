-- uses: analysis_sample
SELECT bed_quart, avg(price) FILTER (penalty = 0) AS price_0,
       avg(price) FILTER (penalty = 1) AS price_1
FROM analysis_sample
GROUP BY bed_quart
