-- The study years' panel rows with their price, plausible or not.
-- uses: panel_snapshot_years
SELECT *,
       1 - tot_discounts / nullif(tot_charges, 0) AS discount_factor,
       (ip_charges + icu_charges + ancillary_charges) * discount_factor - tot_mcare_payment
           AS price_num,
       tot_discharges - mcare_discharges AS price_denom,
       price_num / nullif(price_denom, 0) AS price
FROM panel_snapshot_years
