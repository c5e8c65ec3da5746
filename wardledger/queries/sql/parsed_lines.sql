-- Every delivered line with its file, its unquoted fields, and the reason if it is rejected.
WITH folders AS (
    SELECT 'v1996' AS form_version, 'hosp' AS prefix, unnest(range(1998, 2012))::INT AS folder_year
    UNION ALL
    SELECT 'v2010', 'hosp10', unnest(range(2010, 2018))::INT
), files AS (
    SELECT form_version, folder_year, kind,
           format('{0}/HospitalFY{1}/{2}_{1}_{3}.CSV', form_version, folder_year, prefix, kind)
               AS file_path
    FROM (SELECT *, unnest(['RPT', 'NMRC', 'ALPHA']) AS kind FROM folders)
), split AS (
    SELECT *,
           [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
               AS fields
    FROM delivery_lines LEFT JOIN files USING (file_path)
)
SELECT *,
       CASE WHEN kind IS NULL THEN 'path'
            WHEN coalesce(line_text, '') = '' THEN 'blank'
            WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN 'quoting'
            WHEN len(fields) <> if(kind = 'RPT', 18, 5) THEN 'field_count'
            WHEN NOT regexp_full_match(coalesce(fields[1], ''), '[0-9]{1,18}') THEN 'key'
            WHEN kind <> 'RPT' AND list_count(fields[2:4]) < 3 THEN 'key' END AS reason
FROM split
