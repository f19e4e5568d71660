SELECT *, rank() OVER (ORDER BY plan, total DESC) AS position FROM group_count_multi_key
