WITH links AS (
    SELECT l.*, l.parent_key IS NOT NULL AND k.key_value IS NULL AS broken
    FROM stored_links l LEFT JOIN stored_keys k ON k.table_name = l.parent_table AND k.key_value = l.parent_key
)
SELECT table_name, column_name, parent_table, count(broken) AS rows_checked,
       count(broken) - count(parent_key) AS null_refs, count(*) FILTER (broken) AS violations,
       count(DISTINCT parent_key) FILTER (broken) AS missing_keys
FROM (VALUES ('rooms', 'room_type', 'room_types'), ('bookings', 'room_num', 'rooms'),
             ('bookings', 'guest_id', 'guests'), ('services', 'staff_id', 'staff'),
             ('services', 'booking_id', 'bookings'))
    declared(table_name, column_name, parent_table)
LEFT JOIN links USING (table_name, column_name, parent_table)
GROUP BY table_name, column_name, parent_table
