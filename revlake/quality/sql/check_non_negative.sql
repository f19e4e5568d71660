SELECT * FROM quality_report WHERE check_name = 'non_negative'
