SELECT * FROM quality_report WHERE table_name = 'bronze_feedbacks'
