SELECT * FROM quality_report WHERE check_name IN ('min', 'max', 'mean')
