-- uses: build_panel, build_panel_lenient
WITH sides AS (
    SELECT *, true AS is_strict FROM build_panel
    UNION ALL
    SELECT *, false FROM build_panel_lenient
), gaps AS (
    SELECT provider_number, year, is_strict,
           19 - list_count([street, city, state, zip, county]) - list_count([
               beds, tot_charges, tot_discounts, tot_operating_exp, ip_charges, icu_charges,
               ancillary_charges, tot_discharges, mcare_discharges, mcaid_discharges,
               tot_mcare_payment, secondary_mcare_payment, hvbp_payment, hrrp_payment
           ]) AS missing
    FROM sides
)
SELECT provider_number, year,
       count(*) FILTER (is_strict) AS strict_rows,
       count(*) FILTER (NOT is_strict) AS lenient_rows,
       sum(if(is_strict, missing, 0))::BIGINT AS strict_nulls,
       sum(if(is_strict, 0, missing))::BIGINT AS lenient_nulls
FROM gaps
GROUP BY ALL
HAVING strict_rows <> lenient_rows OR strict_nulls <> lenient_nulls
