-- uses: version_overlap, duplicate_hospitals_per_year, ate_table_robust
-- uses: providers = distinct_providers with build_panel_lenient for build_panel
-- uses: hospitals = hospitals_per_year with build_panel_lenient for build_panel
-- uses: charges = charge_distribution with build_panel_lenient for build_panel
-- uses: prices = price_distribution with build_panel_lenient for build_panel
-- uses: arms = mean_price_by_penalty with analysis_sample_lenient for analysis_sample
-- uses: quartiles = price_pivot with analysis_sample_lenient for analysis_sample
WITH results (result, row_key, measures, figures) AS (
    SELECT 'version_overlap', year::VARCHAR, ['count_1996', 'count_2010'],
           [count_1996, count_2010]::DOUBLE[]
    FROM version_overlap
    UNION ALL
    SELECT 'distinct_providers', 'all', ['providers', 'known_providers'],
           [providers, known_providers]::DOUBLE[]
    FROM providers
    UNION ALL
    SELECT 'duplicate_hospitals_per_year', fyear::VARCHAR, ['hospitals'],
           [hospitals]::DOUBLE[]
    FROM duplicate_hospitals_per_year
    UNION ALL
    SELECT 'hospitals_per_year', year::VARCHAR, ['hosp_count'],
           [hosp_count]::DOUBLE[]
    FROM hospitals
    UNION ALL
    SELECT 'charge_distribution', year::VARCHAR,
           ['n', 'min_log_charge', 'median_log_charge', 'max_log_charge'],
           [n, min_log_charge, median_log_charge, max_log_charge]::DOUBLE[]
    FROM charges
    UNION ALL
    SELECT 'price_distribution', year::VARCHAR, ['n', 'min_price', 'median_price', 'max_price'],
           [n, min_price, median_price, max_price]::DOUBLE[]
    FROM prices
    UNION ALL
    SELECT 'mean_price_by_penalty', penalty::VARCHAR, ['n', 'mean_price'],
           [n, mean_price]::DOUBLE[]
    FROM arms
    UNION ALL
    SELECT 'price_pivot', bed_quart::VARCHAR, ['price_0', 'price_1'],
           [price_0, price_1]::DOUBLE[]
    FROM quartiles
    UNION ALL
    SELECT 'ate_table_robust', estimator::VARCHAR, ['ate', 'se'],
           [ate, se]::DOUBLE[]
    FROM ate_table_robust
)
SELECT result, row_key, unnest(measures) AS measure, unnest(figures) AS value FROM results
