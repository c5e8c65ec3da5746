-- uses: price_parts
SELECT year,
       CASE WHEN price_num IS NULL OR price_denom IS NULL OR beds IS NULL THEN 'missing'
            WHEN price_denom <= 100 + 1e-9 THEN 'few_discharges'
            WHEN price_num <= 0 THEN 'no_revenue'
            WHEN price >= 100000 THEN 'high_price'
            WHEN beds <= 30 THEN 'few_beds'
            ELSE 'kept' END AS outcome,
       count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM price_parts
GROUP BY year, outcome
