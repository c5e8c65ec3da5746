-- uses: analysis_sample_lenient
WITH neighbors AS (
    SELECT bed_quart, 1 - penalty AS penalty,
           first(price ORDER BY provider_number, price) AS neighbor_price
    FROM analysis_sample_lenient
    GROUP BY ALL
)
SELECT avg(if(penalty = 0, price, neighbor_price)) AS mean_control,
       avg(if(penalty = 1, price, neighbor_price)) AS mean_treated,
       mean_treated - mean_control AS ate
FROM analysis_sample_lenient JOIN neighbors USING (bed_quart, penalty)
WHERE (SELECT count(*) FROM neighbors) = 8
