-- uses: report_cell_counts
WITH headers AS (
    SELECT form_version, folder_year, rpt_rec_num, count(*) AS header_rows
    FROM report_headers
    GROUP BY ALL
)
SELECT form_version, folder_year, rpt_rec_num AS report, header_rows,
       coalesce(numeric_rows, 0) AS numeric_rows, coalesce(alpha_rows, 0) AS alpha_rows,
       coalesce(worksheets, 0) AS worksheets, coalesce(addresses, 0) AS addresses
FROM headers LEFT JOIN report_cell_counts USING (form_version, folder_year, rpt_rec_num)
