-- The priced rows with their year's bed cuts, and their quartile or null.
-- uses: priced_panel
SELECT *,
       quantile_cont(beds, 0.25) OVER w AS beds_q1,
       quantile_cont(beds, 0.5) OVER w AS beds_q2,
       quantile_cont(beds, 0.75) OVER w AS beds_q3,
       max(beds) OVER w AS beds_q4,
       CASE WHEN beds < beds_q1 THEN 1
            WHEN beds >= beds_q1 AND beds < beds_q2 THEN 2
            WHEN beds >= beds_q2 AND beds < beds_q3 THEN 3
            WHEN beds > beds_q3 THEN 4 END AS bed_quart
FROM priced_panel
WINDOW w AS (PARTITION BY year)
