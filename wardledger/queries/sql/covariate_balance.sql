-- uses: matched_units
WITH weighted AS (
    SELECT *,
           count(*) OVER (PARTITION BY bed_quart)
               / count(*) OVER (PARTITION BY bed_quart, penalty) AS ipw
    FROM matched_units
), adjustments AS (
    SELECT *, unnest(['none', 'weighted', 'matched']) AS adjustment,
           unnest([1, ipw, 1 + use_count]) AS weight
    FROM weighted
), covariates AS (
    SELECT *, unnest(['beds', 'mcare_discharges']) AS covariate,
           unnest([beds, mcare_discharges]) AS x
    FROM adjustments
)
SELECT covariate, adjustment,
       sum(x * weight) FILTER (penalty = 0) / sum(weight) FILTER (penalty = 0) AS mean_control,
       sum(x * weight) FILTER (penalty = 1) / sum(weight) FILTER (penalty = 1) AS mean_treated,
       (mean_treated - mean_control) / nullif(
           sqrt((var_samp(x) FILTER (penalty = 0) + var_samp(x) FILTER (penalty = 1)) / 2), 0
       ) AS std_diff
FROM covariates
GROUP BY covariate, adjustment
