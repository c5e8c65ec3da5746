-- uses: analysis_sample
SELECT provider_number, price, penalty, bed_quart, avg(penalty) OVER (PARTITION BY bed_quart) AS ps,
       1 / if(penalty = 1, ps, 1 - ps) AS ipw
FROM analysis_sample
