-- Every stored foreign key value as text.
SELECT 'rooms' AS table_name, 'room_type' AS column_name, 'room_types' AS parent_table,
       lower(strip_accents(room_type)) AS parent_key FROM rooms
UNION ALL SELECT 'bookings', 'room_num', 'rooms', CAST(room_num AS VARCHAR) FROM bookings
UNION ALL SELECT 'bookings', 'guest_id', 'guests', CAST(guest_id AS VARCHAR) FROM bookings
UNION ALL SELECT 'services', 'staff_id', 'staff', CAST(staff_id AS VARCHAR) FROM services
UNION ALL SELECT 'services', 'booking_id', 'bookings', CAST(booking_id AS VARCHAR) FROM services
