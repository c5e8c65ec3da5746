-- uses: sample_states
WITH quartiles AS (
    SELECT state, bed_quart, count(*) AS size,
           avg(price) FILTER (penalty = 1) - avg(price) FILTER (penalty = 0) AS difference
    FROM sample_states
    GROUP BY ALL
)
SELECT state, sum(size)::BIGINT AS n, sum(if(difference IS NULL, 0, size))::BIGINT AS n_used,
       sum(size * difference) / nullif(n_used, 0) AS ate
FROM quartiles
GROUP BY state
