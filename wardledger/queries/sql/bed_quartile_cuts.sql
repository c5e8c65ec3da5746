-- uses: sized_hospitals
SELECT year, count(*) AS n, beds_q1, beds_q2, beds_q3, beds_q4,
       count(*) FILTER (beds = beds_q3) AS rows_at_q3
FROM sized_hospitals
GROUP BY ALL
