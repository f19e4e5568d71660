SELECT * FROM quality_report WHERE check_name = 'range'
