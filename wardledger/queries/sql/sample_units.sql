-- The sample rows, numbered so that repeated ones can be told apart.
-- uses: analysis_sample
SELECT row_number() OVER (ORDER BY provider_number, penalty, beds, mcare_discharges, price) AS id, *
FROM analysis_sample
