-- uses: propensity_scores
WITH means AS (
    SELECT count(DISTINCT (bed_quart, penalty)) = 8 AS overlapping,
           sum(ipw * price) FILTER (penalty = 0) / sum(ipw) FILTER (penalty = 0) AS control,
           sum(ipw * price) FILTER (penalty = 1) / sum(ipw) FILTER (penalty = 1) AS treated
    FROM propensity_scores
)
SELECT if(overlapping, control, NULL) AS mean_control,
       if(overlapping, treated, NULL) AS mean_treated,
       mean_treated - mean_control AS ate
FROM means
