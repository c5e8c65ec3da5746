-- uses: restated = build_panel with upsert_reports for panel_input
SELECT * FROM restated
