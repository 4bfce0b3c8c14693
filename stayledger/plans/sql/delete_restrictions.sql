SELECT k.table_name, coalesce(t.room_type, k.key_value) AS key_value, count(parent_key) AS child_rows,
       count(parent_key) = 0 AS can_delete
FROM stored_keys k
LEFT JOIN stored_links l ON l.parent_table = k.table_name AND l.parent_key = k.key_value
LEFT JOIN room_types t ON k.table_name = 'room_types' AND k.key_value = lower(strip_accents(t.room_type))
WHERE k.table_name <> 'services'
GROUP BY 1, 2
