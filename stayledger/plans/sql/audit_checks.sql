SELECT 'guests' AS table_name, 'phone' AS column_name, count(*) AS rows_checked,
       count(*) FILTER (length(CAST(phone AS VARCHAR)) <> 10) AS violations
FROM guests
UNION ALL SELECT 'staff', 'phone', count(*), count(*) FILTER (length(CAST(phone AS VARCHAR)) <> 10) FROM staff
UNION ALL SELECT 'rooms', 'room_num', count(*), count(*) FILTER (length(CAST(room_num AS VARCHAR)) <> 4) FROM rooms
UNION ALL SELECT 'room_types', 'daily_cost', count(*), count(*) FILTER (daily_cost <= 0) FROM room_types
