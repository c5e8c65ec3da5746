-- uses: sized_hospitals
WITH units AS (
    SELECT year, bed_quart, penalty, price,
           count(*) OVER (PARTITION BY year, bed_quart) / count(*) OVER cell AS weight,
           price - avg(price) OVER cell AS residual
    FROM sized_hospitals
    WHERE bed_quart IS NOT NULL
    WINDOW cell AS (PARTITION BY year, bed_quart, penalty)
)
SELECT year, count(price) AS n, count(*) FILTER (penalty = 1) AS n_treated,
       CASE WHEN count(DISTINCT (bed_quart, penalty)) = 8
            THEN sum((2 * penalty - 1) * weight * price) / n END AS ate,
       CASE WHEN count(DISTINCT (bed_quart, penalty)) = 8
            THEN sqrt(sum(residual * residual) / nullif(n - 8, 0) * sum(weight * weight)) / n
       END AS se
FROM (SELECT DISTINCT year FROM sized_hospitals) LEFT JOIN units USING (year)
GROUP BY year
