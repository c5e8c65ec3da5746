-- uses: scan_report_files, scan_numeric_files, scan_alpha_files
WITH cells AS (
    SELECT * EXCLUDE (itm_val_num), itm_val_num AS amount, 'numeric' AS cell_source
    FROM scan_numeric_files
    UNION ALL BY NAME
    SELECT * EXCLUDE (itm_val_num), itm_val_num AS content, 'alpha' AS cell_source
    FROM scan_alpha_files
), agreed AS (
    SELECT delivered_on, form_version, folder_year, rpt_rec_num AS report, variable_name,
           CASE WHEN count(DISTINCT amount) = 1 THEN min(amount) END AS amount,
           CASE WHEN count(DISTINCT content) = 1 THEN min(content) END AS content
    FROM cells JOIN variable_map USING (form_version, cell_source, wksht_cd, line_num, clmn_num)
    GROUP BY ALL
), variables AS (
    SELECT delivered_on, form_version, folder_year, report,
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
           max(amount) FILTER (variable_name = 'secondary_mcare_payment')
               AS secondary_mcare_payment,
           max(amount) FILTER (variable_name = 'hvbp_payment') AS hvbp_payment,
           max(amount) FILTER (variable_name = 'hrrp_payment') AS hrrp_payment,
           max(content) FILTER (variable_name = 'street') AS street,
           max(content) FILTER (variable_name = 'city') AS city,
           max(content) FILTER (variable_name = 'state') AS state,
           max(content) FILTER (variable_name = 'zip') AS zip,
           max(content) FILTER (variable_name = 'county') AS county
    FROM agreed
    GROUP BY ALL
), headers AS (
    SELECT delivered_on, form_version, folder_year, rpt_rec_num AS report,
           prvdr_num AS provider_number, npi, rpt_stus_cd AS status, fy_bgn_dt AS fy_start,
           fy_end_dt AS fy_end, proc_dt AS date_processed, fi_creat_dt AS date_created
    FROM scan_report_files
), dated AS (
    SELECT * EXCLUDE (fy_start, fy_end, date_processed, date_created),
           CASE WHEN COLUMNS('^(fy|date)_') SIMILAR TO '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'
                 AND COLUMNS('^(fy|date)_') NOT LIKE '%/0000'
                THEN try_strptime(COLUMNS('^(fy|date)_'), '%m/%d/%Y')::DATE END
    FROM headers
)
SELECT delivered_on, form_version, folder_year, report, provider_number, npi, status,
       year(fy_end)::INT AS fyear, fy_start, fy_end, date_processed, date_created, beds,
       tot_charges, abs(tot_discounts) AS tot_discounts, tot_operating_exp, ip_charges,
       icu_charges, ancillary_charges, tot_discharges, mcare_discharges, mcaid_discharges,
       tot_mcare_payment, secondary_mcare_payment, hvbp_payment, abs(hrrp_payment) AS hrrp_payment,
       street, city, state, zip, county
FROM dated LEFT JOIN variables USING (delivered_on, form_version, folder_year, report)
