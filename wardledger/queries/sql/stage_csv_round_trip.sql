-- uses: extract_v2010
SELECT * FROM extract_v2010
