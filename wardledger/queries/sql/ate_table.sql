-- uses: quartile_matches
WITH units AS (
    SELECT *,
           avg(pow(effect - tau, 2) + other_variance) OVER () / 2 AS sigma2,
           sum(weight * price) OVER arm / sum(weight) OVER arm AS arm_mean
    FROM quartile_matches
    WINDOW arm AS (PARTITION BY penalty)
), errors AS (
    SELECT count(*) AS n, avg(effect) AS ate,
           sqrt(sum(pow(effect - tau, 2) + (uses * uses + 2 * uses - uses / own_size) * sigma2)) / n
               AS matching,
           sqrt(sum(weight * pow(price - arm_mean, 2)) / (n - 2)
                * (1 / sum(weight * penalty) + 1 / sum(weight * (1 - penalty)))) AS weighting,
           sqrt(sum(pow(price - own_mean, 2)) / nullif(n - 8, 0) * sum(weight * weight)) / n
               AS regression
    FROM units
)
SELECT unnest(['INV', 'MAH', 'IPW', 'OLS']) AS estimator, ate,
       unnest([matching, matching, weighting, regression]) AS se
FROM errors
