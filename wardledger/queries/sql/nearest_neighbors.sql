-- uses: matched_units
SELECT provider_number, penalty, beds, mcare_discharges, price,
       distance, matches, matched_price, effect, use_count
FROM matched_units
