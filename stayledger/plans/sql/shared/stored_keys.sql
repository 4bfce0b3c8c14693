-- Every stored key as text, room type names in the form they are compared in.
SELECT 'room_types' AS table_name, lower(strip_accents(room_type)) AS key_value FROM room_types
UNION ALL SELECT 'rooms', CAST(room_num AS VARCHAR) FROM rooms
UNION ALL SELECT 'guests', CAST(guest_id AS VARCHAR) FROM guests
UNION ALL SELECT 'staff', CAST(staff_id AS VARCHAR) FROM staff
UNION ALL SELECT 'bookings', CAST(booking_id AS VARCHAR) FROM bookings
UNION ALL SELECT 'services', CAST(service_id AS VARCHAR) FROM services
