-- uses: analysis_sample
SELECT penalty, count(*) AS n, avg(price) AS mean_price FROM analysis_sample GROUP BY penalty
