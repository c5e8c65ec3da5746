-- uses: leniently_ruled_reports
WITH merging AS (
    SELECT *, (form_version, folder_year, report) AS filed,
           if(rule = 'weighted_average', days, 1) AS part,
           if(rule = 'weighted_average', total_days, 1) AS whole
    FROM leniently_ruled_reports
    WHERE rule IN ('total for year', 'weighted_average')
)
SELECT provider_number, fyear AS year, fy_start, fy_end, date_processed, date_created, beds,
       tot_charges, tot_discounts, tot_operating_exp, ip_charges, icu_charges, ancillary_charges,
       tot_discharges, mcare_discharges, mcaid_discharges, tot_mcare_payment,
       secondary_mcare_payment, hvbp_payment, hrrp_payment, street, city, state, zip, county,
       rule AS source
FROM leniently_ruled_reports
WHERE rule IN ('unique reports', 'primary report')
UNION ALL
SELECT provider_number, fyear,
       min(fy_start), max(fy_end), max(date_processed), min(date_created), max(beds),
       coalesce(sum(tot_charges * part) / whole, 0),
       coalesce(sum(tot_discounts * part) / whole, 0),
       coalesce(sum(tot_operating_exp * part) / whole, 0),
       coalesce(sum(ip_charges * part) / whole, 0),
       coalesce(sum(icu_charges * part) / whole, 0),
       coalesce(sum(ancillary_charges * part) / whole, 0),
       coalesce(sum(tot_discharges * part) / whole, 0),
       coalesce(sum(mcare_discharges * part) / whole, 0),
       coalesce(sum(mcaid_discharges * part) / whole, 0),
       coalesce(sum(tot_mcare_payment * part) / whole, 0),
       coalesce(sum(secondary_mcare_payment * part) / whole, 0),
       coalesce(sum(hvbp_payment * part) / whole, 0),
       coalesce(sum(hrrp_payment * part) / whole, 0),
       any_value(street ORDER BY filed),
       any_value(city ORDER BY filed),
       any_value(state ORDER BY filed),
       any_value(zip ORDER BY filed),
       any_value(county ORDER BY filed),
       rule
FROM merging
GROUP BY provider_number, fyear, rule, whole
