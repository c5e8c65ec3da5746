-- uses: wide_reports
SELECT report, provider_number, npi, fy_start, fy_end, date_processed, date_created, status,
       folder_year AS year, beds, tot_charges, tot_discounts, tot_operating_exp, ip_charges,
       icu_charges, ancillary_charges, tot_discharges, mcare_discharges, mcaid_discharges,
       tot_mcare_payment, secondary_mcare_payment, street, city, state, zip, county
FROM wide_reports
WHERE form_version = 'v1996'
