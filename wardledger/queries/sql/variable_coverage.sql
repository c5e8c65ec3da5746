-- uses: wide_reports
WITH flags AS (
    SELECT DISTINCT form_version, folder_year, report,
           COLUMNS(* EXCLUDE (form_version, folder_year, report, provider_number, npi, fy_start,
                              fy_end, date_processed, date_created, status)) IS NOT NULL
    FROM wide_reports
), long AS (
    UNPIVOT flags ON COLUMNS(* EXCLUDE (form_version, folder_year, report))
    INTO NAME variable_name VALUE has_value
)
SELECT form_version, folder_year, variable_name, count(*) AS reports,
       count(*) FILTER (has_value) AS filled, filled / reports AS share
FROM long JOIN variable_map USING (form_version, variable_name)
GROUP BY form_version, folder_year, variable_name
