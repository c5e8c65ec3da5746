-- uses: build_panel
SELECT * FROM build_panel WHERE year BETWEEN 2008 AND 2015
