-- uses: priced_panel
SELECT year, count(*) AS n, min(price) AS min_price, median(price) AS median_price,
       max(price) AS max_price
FROM priced_panel
GROUP BY year
