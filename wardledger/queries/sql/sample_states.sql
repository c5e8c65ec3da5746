-- The numbered sample rows with their state, spelled uniformly.
-- uses: sized_hospitals
SELECT row_number() OVER () AS id, beds, mcare_discharges, price, penalty, bed_quart,
       nullif(translate(trim(state, ' '),
                        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')
           AS state
FROM sized_hospitals
WHERE year = 2012 AND bed_quart IS NOT NULL
