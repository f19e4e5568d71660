SELECT * FROM quality_report WHERE check_name IN ('filled_on_nps', 'filled_elsewhere')
