SELECT * FROM $daily_panel
