-- uses: build_panel
SELECT * FROM build_panel WHERE source = 'primary report'
