-- By brute force, the squared distance from every unit to every unit of the other arm.
-- uses: sample_units
WITH units AS (
    SELECT *, var_samp(beds) OVER () AS bb, var_samp(mcare_discharges) OVER () AS mm,
           covar_samp(beds, mcare_discharges) OVER () AS bm
    FROM sample_units
), gaps AS (
    SELECT unit.id, other.id AS match_id, other.price AS match_price, unit.bb, unit.mm, unit.bm,
           unit.beds - other.beds AS b, unit.mcare_discharges - other.mcare_discharges AS m
    FROM units unit JOIN units other ON other.penalty = 1 - unit.penalty
)
SELECT id, match_id, match_price,
       (mm * b * b - 2 * bm * b * m + bb * m * m) / (bb * mm - bm * bm) AS squared
FROM gaps
WHERE bb * mm - bm * bm > 1e-12 * bb * mm
