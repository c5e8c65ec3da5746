-- uses: priced_panel
SELECT provider_number, year, beds, mcare_discharges, discount_factor, price_num, price_denom,
       price, hrrp_penalty, penalty
FROM priced_panel
