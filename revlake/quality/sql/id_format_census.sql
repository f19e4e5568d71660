SELECT * FROM quality_report WHERE check_name IN ('prefix_upper', 'prefix_lower')
