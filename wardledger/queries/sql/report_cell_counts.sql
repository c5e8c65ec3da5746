-- The size of every report that has a cell, with or without a header.
WITH cells AS (
    SELECT *, true AS is_numeric FROM numeric_cells
    UNION ALL BY NAME
    SELECT *, false AS is_numeric FROM alpha_cells
)
SELECT form_version, folder_year, rpt_rec_num,
       count(*) FILTER (is_numeric) AS numeric_rows, count(*) FILTER (NOT is_numeric) AS alpha_rows,
       count(DISTINCT wksht_cd) AS worksheets,
       count(DISTINCT (wksht_cd, line_num, clmn_num)) AS addresses
FROM cells
GROUP BY ALL
