SELECT table_name, row_order, reason, if(reason = 'superseded', winner, NULL) AS superseded_by
FROM row_fates
WHERE reason IS NOT NULL
