-- uses: parsed_lines
SELECT delivered_on, form_version, folder_year,
       count(*) FILTER (kind = 'RPT') AS rpt_lines,
       count(*) FILTER (kind = 'NMRC') AS nmrc_lines,
       count(*) FILTER (kind = 'ALPHA') AS alpha_lines,
       count(DISTINCT kind) = 3 AS complete
FROM parsed_lines
WHERE kind IS NOT NULL
GROUP BY ALL
