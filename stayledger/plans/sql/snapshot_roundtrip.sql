SELECT target_table AS table_name, r.column_name, count(c.column_name) AS row_count,
       count(c.column_name) - count(cell) AS null_count,
       coalesce(sum(CASE form
           WHEN 'text' THEN length(cell)
           WHEN 'boolean' THEN CAST(cell = 'true' AS INTEGER)
           WHEN 'date' THEN CAST(cell AS DATE) - DATE '1970-01-01'
           WHEN 'time' THEN date_sub('second', TIMESTAMP '1970-01-01', CAST(split_part(cell, '.', 1) AS TIMESTAMP))
           ELSE CAST(cell AS DECIMAL(38, 2))
       END), 0) AS control_total
FROM column_rules r
LEFT JOIN stored_cells c ON c.table_name = r.target_table AND c.column_name = r.column_name
GROUP BY target_table, r.column_name
