-- uses: ruled_reports
WITH merging AS (
    SELECT *, (form_version, folder_year, report) AS filed,
           if(rule = 'weighted_average', days, 1) AS part,
           if(rule = 'weighted_average', total_days, 1) AS whole
    FROM ruled_reports
    WHERE rule IN ('total for year', 'weighted_average')
)
SELECT provider_number, fyear AS year, fy_start, fy_end, date_processed, date_created, beds,
       tot_charges, tot_discounts, tot_operating_exp, ip_charges, icu_charges, ancillary_charges,
       tot_discharges, mcare_discharges, mcaid_discharges, tot_mcare_payment,
       secondary_mcare_payment, hvbp_payment, hrrp_payment, street, city, state, zip, county,
       rule AS source
FROM ruled_reports
WHERE rule IN ('unique reports', 'primary report')
UNION ALL
SELECT provider_number, fyear,
       if(bool_or(fy_start IS NULL), NULL, min(fy_start)),
       if(bool_or(fy_end IS NULL), NULL, max(fy_end)),
       if(bool_or(date_processed IS NULL), NULL, max(date_processed)),
       if(bool_or(date_created IS NULL), NULL, min(date_created)),
       if(bool_or(beds IS NULL), NULL, max(beds)),
       if(bool_or(tot_charges IS NULL), NULL, sum(tot_charges * part) / whole),
       if(bool_or(tot_discounts IS NULL), NULL, sum(tot_discounts * part) / whole),
       if(bool_or(tot_operating_exp IS NULL), NULL, sum(tot_operating_exp * part) / whole),
       if(bool_or(ip_charges IS NULL), NULL, sum(ip_charges * part) / whole),
       if(bool_or(icu_charges IS NULL), NULL, sum(icu_charges * part) / whole),
       if(bool_or(ancillary_charges IS NULL), NULL, sum(ancillary_charges * part) / whole),
       if(bool_or(tot_discharges IS NULL), NULL, sum(tot_discharges * part) / whole),
       if(bool_or(mcare_discharges IS NULL), NULL, sum(mcare_discharges * part) / whole),
       if(bool_or(mcaid_discharges IS NULL), NULL, sum(mcaid_discharges * part) / whole),
       if(bool_or(tot_mcare_payment IS NULL), NULL, sum(tot_mcare_payment * part) / whole),
       if(bool_or(secondary_mcare_payment IS NULL), NULL,
          sum(secondary_mcare_payment * part) / whole),
       sum(coalesce(hvbp_payment, 0) * part) / whole,
       sum(coalesce(hrrp_payment, 0) * part) / whole,
       first(street ORDER BY filed),
       first(city ORDER BY filed),
       first(state ORDER BY filed),
       first(zip ORDER BY filed),
       first(county ORDER BY filed),
       rule
FROM merging
GROUP BY provider_number, fyear, rule, whole
