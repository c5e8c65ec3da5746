-- The second build saves a panel only if screening left nothing out, so both leave the same one.
-- uses: report_faults, study_headers
-- uses: screened_panel = build_panel with screened_reports for panel_input
WITH runs AS (
    SELECT 'screened' AS run, count(*) AS header_rows, 0 AS bad_dates, 0 AS bad_numbers
    FROM study_headers ANTI JOIN report_faults USING (form_version, folder_year, report)
    UNION ALL
    SELECT 'as_filed', (SELECT count(*) FROM study_headers),
           count(*) FILTER (kind = 'date'), count(*) FILTER (kind = 'number')
    FROM report_faults
)
SELECT run, if(bad_dates + bad_numbers = 0, 'saved', 'stopped') AS outcome,
       header_rows, bad_dates, bad_numbers,
       (SELECT count(*) FROM screened_panel) AS panel_rows,
       (SELECT sum(tot_charges) FROM screened_panel) AS control_total
FROM runs
