-- The panel rows with a plausible price, and their penalty flags.
-- uses: price_parts
SELECT *,
       (abs(coalesce(hrrp_payment, 0)) > 0)::INT AS hrrp_penalty,
       (coalesce(hvbp_payment, 0) - abs(coalesce(hrrp_payment, 0)) < 0)::INT AS penalty
FROM price_parts
WHERE price_denom > 100 + 1e-9 AND price_num > 0 AND price < 100000 AND beds > 30
