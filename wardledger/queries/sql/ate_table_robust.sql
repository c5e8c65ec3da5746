-- uses: lenient_matches = quartile_matches with analysis_sample_lenient for analysis_sample
WITH units AS (
    -- `residual` is that of the regression on penalty and quartile dummies with squared weights.
    SELECT *, var_pop(effect) OVER (PARTITION BY penalty) AS arm_variance,
           price - own_mean + (2 * penalty - 1) * (quartile_effect - tau) / weight AS residual
    FROM lenient_matches
), errors AS (
    SELECT count(*) AS n, avg(effect) AS ate,
           sqrt(sum(weight * weight * arm_variance)) / n AS matching,
           sqrt(sum(pow(weight * residual, 2))) / n AS weighting,
           sqrt(sum(pow(weight * (price - own_mean), 2))) / n AS regression
    FROM units
)
SELECT unnest(['INV', 'MAH', 'IPW', 'OLS']) AS estimator, ate,
       unnest([matching, matching, weighting, regression]) AS se
FROM errors
