-- uses: sized_hospitals
SELECT provider_number, beds, mcare_discharges, price, penalty, bed_quart,
       (bed_quart = 1)::INT AS bed_size1, (bed_quart = 2)::INT AS bed_size2,
       (bed_quart = 3)::INT AS bed_size3, (bed_quart = 4)::INT AS bed_size4
FROM sized_hospitals
WHERE year = 2012 AND bed_quart IS NOT NULL
