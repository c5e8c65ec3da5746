-- uses: version_overlap, distinct_providers, duplicate_reports_per_year, hospitals_per_year
-- uses: charge_distribution, price_distribution, penalty_share_by_year, mean_price_by_penalty
-- uses: price_pivot, ate_ipw, ate_table
WITH results (result, row_key, measures, figures) AS (
    SELECT 'version_overlap', year::VARCHAR, ['count_1996', 'count_2010'],
           [count_1996, count_2010]::DOUBLE[]
    FROM version_overlap
    UNION ALL
    SELECT 'distinct_providers', 'all', ['providers', 'known_providers'],
           [providers, known_providers]::DOUBLE[]
    FROM distinct_providers
    UNION ALL
    SELECT 'duplicate_reports_per_year', fyear::VARCHAR, ['duplicates'],
           [duplicates]::DOUBLE[]
    FROM duplicate_reports_per_year
    UNION ALL
    SELECT 'hospitals_per_year', year::VARCHAR, ['hosp_count'],
           [hosp_count]::DOUBLE[]
    FROM hospitals_per_year
    UNION ALL
    SELECT 'charge_distribution', year::VARCHAR,
           ['n', 'min_log_charge', 'median_log_charge', 'max_log_charge'],
           [n, min_log_charge, median_log_charge, max_log_charge]::DOUBLE[]
    FROM charge_distribution
    UNION ALL
    SELECT 'price_distribution', year::VARCHAR, ['n', 'min_price', 'median_price', 'max_price'],
           [n, min_price, median_price, max_price]::DOUBLE[]
    FROM price_distribution
    UNION ALL
    SELECT 'penalty_share_by_year', year::VARCHAR, ['n', 'penalty_share', 'hrrp_share'],
           [n, penalty_share, hrrp_share]::DOUBLE[]
    FROM penalty_share_by_year
    UNION ALL
    SELECT 'mean_price_by_penalty', penalty::VARCHAR, ['n', 'mean_price'],
           [n, mean_price]::DOUBLE[]
    FROM mean_price_by_penalty
    UNION ALL
    SELECT 'price_pivot', bed_quart::VARCHAR, ['price_0', 'price_1'],
           [price_0, price_1]::DOUBLE[]
    FROM price_pivot
    UNION ALL
    SELECT 'ate_ipw', 'all', ['mean_control', 'mean_treated', 'ate'],
           [mean_control, mean_treated, ate]::DOUBLE[]
    FROM ate_ipw
    UNION ALL
    SELECT 'ate_table', estimator::VARCHAR, ['ate', 'se'],
           [ate, se]::DOUBLE[]
    FROM ate_table
)
SELECT result, row_key, unnest(measures) AS measure, unnest(figures) AS value FROM results
