-- Each matched unit with a summary of its matches and of its use as a match.
-- uses: sample_units, matched_pairs
WITH found AS (
    SELECT id, sqrt(min(squared)) AS distance, count(*) AS matches,
           avg(match_price) AS matched_price, var_pop(match_price) AS matched_variance
    FROM matched_pairs
    GROUP BY id
), used AS (
    SELECT match_id AS id, sum(share) AS shares, sum(share * share) AS squares
    FROM matched_pairs
    GROUP BY match_id
)
SELECT *, (2 * penalty - 1) * (price - matched_price) AS effect,
       coalesce(shares, 0) AS use_count, coalesce(squares, 0) AS squared_shares
FROM sample_units JOIN found USING (id) LEFT JOIN used USING (id)
