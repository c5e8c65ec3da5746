-- uses: parsed_lines
SELECT delivered_on, file_path, count(*) - count(reason) AS accepted, count(reason) AS rejected
FROM parsed_lines
GROUP BY ALL
