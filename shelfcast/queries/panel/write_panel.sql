SELECT * FROM $scan_panel
