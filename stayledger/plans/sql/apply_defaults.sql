SELECT line_no, column_name, target_table, CASE WHEN given THEN raw ELSE fallback END AS filled_value,
       NOT given AS defaulted
FROM import_cells
JOIN (VALUES ('job_position', 'Unallocated'), ('is_occupied', 'false'), ('check_in', '2025-01-01 00:00:00'),
             ('check_out', NULL), ('misc_charges', '0')) fallbacks(column_name, fallback) USING (column_name)
