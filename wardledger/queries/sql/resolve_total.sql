-- uses: build_panel
SELECT * FROM build_panel WHERE source = 'total for year'
