-- uses: analysis_sample
SELECT penalty, bed_quart, count(*) AS n, avg(price) AS mean_price FROM analysis_sample GROUP BY ALL
