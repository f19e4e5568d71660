SELECT * FROM quality_report WHERE check_name = 'null_count'
