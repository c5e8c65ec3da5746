-- uses: sized_hospitals
WITH quartiles AS (
    SELECT year, unnest([1, 2, 3, 4]) AS bed_quart FROM (SELECT DISTINCT year FROM sized_hospitals)
)
SELECT year, bed_quart,
       count(*) FILTER (penalty = 0) AS n_control, count(*) FILTER (penalty = 1) AS n_treated,
       count(DISTINCT penalty) = 2 AS has_both
FROM quartiles LEFT JOIN sized_hospitals USING (year, bed_quart)
GROUP BY year, bed_quart
