-- Each sample row matched to the whole other arm of its quartile.
-- uses: analysis_sample
WITH cells AS (
    SELECT bed_quart, penalty, count(*) AS size, avg(price) AS mean, var_pop(price) AS variance
    FROM analysis_sample
    GROUP BY ALL
)
SELECT unit.price, unit.penalty,
       own.size AS own_size, own.mean AS own_mean, other.variance AS other_variance,
       other.size / own.size AS uses,
       1 + uses AS weight,
       (2 * unit.penalty - 1) * (unit.price - other.mean) AS effect,
       (2 * unit.penalty - 1) * (own.mean - other.mean) AS quartile_effect,
       avg(effect) OVER () AS tau
FROM analysis_sample unit
JOIN cells own ON own.bed_quart = unit.bed_quart AND own.penalty = unit.penalty
JOIN cells other ON other.bed_quart = unit.bed_quart AND other.penalty = 1 - unit.penalty
WHERE (SELECT count(*) FROM cells) = 8
