-- The reports that the panel is built from.
-- uses: harmonize_reports
SELECT * FROM harmonize_reports
