-- uses: sample_units, matched_units
SELECT (SELECT count(*) FROM sample_units) AS n, avg(effect) AS ate,
       sqrt(sum(pow(effect - tau, 2))
            + sum(use_count * use_count + 2 * use_count - squared_shares)
              * avg(pow(effect - tau, 2) + matched_variance) / 2) / count(*) AS se
FROM (SELECT *, avg(effect) OVER () AS tau FROM matched_units)
