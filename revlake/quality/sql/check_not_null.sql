SELECT * FROM quality_report WHERE check_name = 'not_null'
