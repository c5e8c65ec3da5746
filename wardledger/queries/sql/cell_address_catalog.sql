-- uses: numeric_values
WITH addresses AS (
    SELECT form_version, wksht_cd, line_num, clmn_num, count(*) AS cells,
           count(DISTINCT (folder_year, rpt_rec_num)) AS reports,
           min(amount) AS min_value, max(amount) AS max_value
    FROM numeric_values
    GROUP BY ALL
), mapped AS (
    SELECT form_version, wksht_cd, line_num, clmn_num, min(variable_name) AS variable_name
    FROM variable_map
    WHERE cell_source = 'numeric'
    GROUP BY ALL
)
SELECT * FROM addresses LEFT JOIN mapped USING (form_version, wksht_cd, line_num, clmn_num)
