-- By brute force, the squared distance from every unit to every unit of the other arm.
-- uses: sample_units
WITH units AS (
    SELECT *, nullif(var_samp(beds) OVER (), 0) AS bb,
           nullif(var_samp(mcare_discharges) OVER (), 0) AS mm
    FROM sample_units
)
SELECT unit.id, other.id AS match_id, other.price AS match_price,
       coalesce(pow(unit.beds - other.beds, 2) / unit.bb, 0)
           + coalesce(pow(unit.mcare_discharges - other.mcare_discharges, 2) / unit.mm, 0)
           AS squared
FROM units unit JOIN units other ON other.penalty = 1 - unit.penalty
