-- uses: report_cell_counts
SELECT form_version, folder_year, rpt_rec_num AS report, numeric_rows, alpha_rows
FROM report_cell_counts ANTI JOIN report_headers USING (form_version, folder_year, rpt_rec_num)
