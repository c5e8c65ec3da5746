-- uses: ate_table_robust
WITH cells AS (
    SELECT estimator, unnest(['ATE', 'SE']) AS statistic, unnest([ate, se]) AS figure
    FROM ate_table_robust
), printed AS (
    SELECT *, format('{:,.2f}', if(abs(figure) <= 0.005, 0, figure)) AS shown FROM cells
)
SELECT statistic,
       max(shown) FILTER (estimator = 'INV') AS inv, max(shown) FILTER (estimator = 'MAH') AS mah,
       max(shown) FILTER (estimator = 'IPW') AS ipw, max(shown) FILTER (estimator = 'OLS') AS ols
FROM printed
GROUP BY statistic
