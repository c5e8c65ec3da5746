-- uses: panel_snapshot_years
SELECT count(DISTINCT provider_number) + least(count(*) - count(provider_number), 1) AS providers,
       count(DISTINCT provider_number) AS known_providers
FROM panel_snapshot_years
