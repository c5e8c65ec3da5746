-- The numeric variables of every report that has a mapped numeric cell.
-- uses: numeric_values
WITH agreed AS (
    SELECT form_version, folder_year, rpt_rec_num AS report, variable_name,
           CASE WHEN count(DISTINCT amount) = 1 THEN min(amount) END AS amount
    FROM numeric_values JOIN variable_map USING (form_version, wksht_cd, line_num, clmn_num)
    WHERE cell_source = 'numeric'
    GROUP BY ALL
)
SELECT form_version, folder_year, report,
       max(amount) FILTER (variable_name = 'beds') AS beds,
       max(amount) FILTER (variable_name = 'tot_charges') AS tot_charges,
       max(amount) FILTER (variable_name = 'tot_discounts') AS tot_discounts,
       max(amount) FILTER (variable_name = 'tot_operating_exp') AS tot_operating_exp,
       max(amount) FILTER (variable_name = 'ip_charges') AS ip_charges,
       max(amount) FILTER (variable_name = 'icu_charges') AS icu_charges,
       max(amount) FILTER (variable_name = 'ancillary_charges') AS ancillary_charges,
       max(amount) FILTER (variable_name = 'tot_discharges') AS tot_discharges,
       max(amount) FILTER (variable_name = 'mcare_discharges') AS mcare_discharges,
       max(amount) FILTER (variable_name = 'mcaid_discharges') AS mcaid_discharges,
       max(amount) FILTER (variable_name = 'tot_mcare_payment') AS tot_mcare_payment,
       max(amount) FILTER (variable_name = 'secondary_mcare_payment') AS secondary_mcare_payment,
       max(amount) FILTER (variable_name = 'hvbp_payment') AS hvbp_payment,
       max(amount) FILTER (variable_name = 'hrrp_payment') AS hrrp_payment
FROM agreed
GROUP BY ALL
