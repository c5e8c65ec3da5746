-- uses: study_headers
SELECT folder_year AS year,
       nullif(count(*) FILTER (form_version = 'v1996'), 0) AS count_1996,
       nullif(count(*) FILTER (form_version = 'v2010'), 0) AS count_2010
FROM study_headers
GROUP BY folder_year
