-- uses: report_measures, study_headers
SELECT * FROM report_measures SEMI JOIN study_headers USING (form_version, folder_year, report)
