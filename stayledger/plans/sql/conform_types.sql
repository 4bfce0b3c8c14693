SELECT line_no, column_name, target_table, fault AS reason, raw AS raw_value FROM import_cells WHERE fault IS NOT NULL
UNION ALL
SELECT line_no, 'payload', target_table, 'MALFORMED', NULL FROM import_lines ANTI JOIN import_cells USING (line_no)
