-- Each unit's nearest units with all ties, and the share that each has in the match.
-- uses: inverse_variance_distances
WITH nearest AS (SELECT id, min(squared) AS least FROM inverse_variance_distances GROUP BY id)
SELECT *, 1 / count(*) OVER (PARTITION BY id) AS share
FROM inverse_variance_distances JOIN nearest USING (id)
WHERE squared <= least * (1 + 1e-9)
