-- The columns of the stored tables: type, longest text, and whether they are a key or required.
WITH person(column_name, form, longest, need) AS (VALUES
    ('email', 'text', 50, 'required'), ('first_name', 'text', 50, 'required'), ('middle_initial', 'text', 1, NULL),
    ('last_name', 'text', 50, 'required'), ('phone', 'bigint', NULL, 'required'), ('gender', 'text', 1, 'required'),
    ('birth_date', 'date', NULL, NULL), ('address', 'text', 255, 'required')
)
SELECT unnest(['guests', 'staff']) AS target_table, * FROM person
UNION ALL VALUES
    ('room_types', 'room_type', 'text', 20, 'key'),
    ('room_types', 'daily_cost', 'money', NULL, 'required'),
    ('room_types', 'capacity', 'int', NULL, NULL),
    ('rooms', 'room_num', 'bigint', NULL, 'key'),
    ('rooms', 'room_type', 'text', 20, NULL),
    ('rooms', 'is_occupied', 'boolean', NULL, NULL),
    ('guests', 'guest_id', 'bigint', NULL, 'auto key'),
    ('staff', 'staff_id', 'bigint', NULL, 'auto key'),
    ('staff', 'job_position', 'text', 30, NULL),
    ('bookings', 'booking_id', 'bigint', NULL, 'auto key'),
    ('bookings', 'room_num', 'bigint', NULL, NULL),
    ('bookings', 'guest_id', 'bigint', NULL, NULL),
    ('bookings', 'check_in', 'time', NULL, 'required'),
    ('bookings', 'check_out', 'time', NULL, NULL),
    ('bookings', 'misc_charges', 'money', NULL, NULL),
    ('services', 'service_id', 'bigint', NULL, 'auto key'),
    ('services', 'description', 'text', 255, 'required'),
    ('services', 'staff_id', 'bigint', NULL, NULL),
    ('services', 'booking_id', 'bigint', NULL, NULL),
    ('services', 'service_cost', 'money', NULL, NULL)
