-- The harmonized reports that have no fault.
-- uses: harmonize_reports, report_faults
SELECT * FROM harmonize_reports ANTI JOIN report_faults USING (form_version, folder_year, report)
