-- uses: build_panel
SELECT * FROM build_panel WHERE source = 'unique reports'
