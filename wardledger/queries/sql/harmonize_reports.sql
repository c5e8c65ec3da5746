-- uses: wide_reports
WITH dated AS (
    SELECT * EXCLUDE (fy_start, fy_end, date_processed, date_created),
           CASE WHEN COLUMNS('^(fy|date)_') SIMILAR TO '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'
                 AND COLUMNS('^(fy|date)_') NOT LIKE '%/0000'
                THEN try_strptime(COLUMNS('^(fy|date)_'), '%m/%d/%Y')::DATE END
    FROM wide_reports
)
SELECT form_version, folder_year, report, provider_number, npi, status,
       year(fy_end)::INT AS fyear, fy_start, fy_end, date_processed, date_created, beds,
       tot_charges, abs(tot_discounts) AS tot_discounts, tot_operating_exp, ip_charges,
       icu_charges, ancillary_charges, tot_discharges, mcare_discharges, mcaid_discharges,
       tot_mcare_payment, secondary_mcare_payment, hvbp_payment, abs(hrrp_payment) AS hrrp_payment,
       street, city, state, zip, county
FROM dated
