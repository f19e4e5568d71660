-- Every field of the three exports.
SELECT 'raw_customers' AS table_name, column_name, cell
FROM raw_customers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_order)))
UNION ALL
SELECT 'raw_subscriptions', column_name, cell
FROM raw_subscriptions UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_order)))
UNION ALL
SELECT 'raw_feedbacks', column_name, cell
FROM raw_feedbacks UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_order)))
