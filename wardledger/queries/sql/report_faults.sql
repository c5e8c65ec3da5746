-- The invalid dates and mapped junk numbers of the study's reports.
-- uses: invalid_date_audit, invalid_measure_audit, study_headers
SELECT *
FROM (
    SELECT form_version, folder_year, report, 'date' AS kind
    FROM invalid_date_audit WHERE problem = 'invalid'
    UNION ALL
    SELECT form_version, folder_year, report, 'number' FROM invalid_measure_audit WHERE mapped
) SEMI JOIN study_headers USING (form_version, folder_year, report)
