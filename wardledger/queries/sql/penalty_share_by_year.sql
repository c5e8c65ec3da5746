-- uses: priced_panel
SELECT year, count(*) AS n, avg(penalty) AS penalty_share, avg(hrrp_penalty) AS hrrp_share
FROM priced_panel
GROUP BY year
