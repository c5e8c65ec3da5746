-- uses: harmonize_reports, extract_delivered_reports
WITH winners AS (
    SELECT *
    FROM extract_delivered_reports
    QUALIFY delivered_on = max(delivered_on) OVER (PARTITION BY form_version, folder_year, report)
)
SELECT *, NULL::DATE AS delivered_on, 'kept' AS action
FROM harmonize_reports ANTI JOIN winners USING (form_version, folder_year, report)
UNION ALL BY NAME
SELECT *, 'replaced' AS action
FROM winners SEMI JOIN harmonize_reports USING (form_version, folder_year, report)
UNION ALL BY NAME
SELECT *, 'inserted' AS action
FROM winners ANTI JOIN harmonize_reports USING (form_version, folder_year, report)
