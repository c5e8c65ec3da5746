-- uses: numeric_values
WITH addresses AS (
    SELECT 'numeric' AS cell_source, form_version, folder_year, rpt_rec_num AS report, wksht_cd,
           line_num, clmn_num, count(*) AS copies, count(DISTINCT amount) AS distinct_values
    FROM numeric_values
    GROUP BY ALL
    UNION ALL
    SELECT 'alpha', form_version, folder_year, rpt_rec_num, wksht_cd,
           line_num, clmn_num, count(*), count(DISTINCT nullif(itm_val_num, ''))
    FROM alpha_cells
    GROUP BY ALL
)
SELECT *, distinct_values > 1 AS conflict FROM addresses WHERE copies > 1
