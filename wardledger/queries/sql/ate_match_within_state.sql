-- uses: sample_states
WITH units AS (
    SELECT *, nullif(var_samp(beds) OVER (), 0) AS bb,
           nullif(var_samp(mcare_discharges) OVER (), 0) AS mm
    FROM sample_states
), pairs AS (
    SELECT unit.id, (2 * unit.penalty - 1) * (unit.price - other.price) AS difference,
           coalesce(pow(unit.beds - other.beds, 2) / unit.bb, 0)
               + coalesce(pow(unit.mcare_discharges - other.mcare_discharges, 2) / unit.mm, 0)
               AS squared
    FROM units unit
    JOIN units other ON other.state = unit.state AND other.penalty = 1 - unit.penalty
    QUALIFY squared <= min(squared) OVER (PARTITION BY unit.id) * (1 + 1e-9)
)
SELECT count(*) AS n_matched, (SELECT count(*) FROM units) - count(*) AS n_unmatched,
       avg(effect) AS ate
FROM (SELECT avg(difference) AS effect FROM pairs GROUP BY id)
