-- Every stored value as text, one row each.
SELECT table_name, column_name, json_extract_string(whole_row, '$.' || column_name) AS cell
FROM (
    SELECT *, unnest(json_keys(whole_row)) AS column_name
    FROM (
        SELECT 'room_types' AS table_name, to_json(t) AS whole_row
        FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM room_types) t
        UNION ALL SELECT 'rooms', to_json(t) FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM rooms) t
        UNION ALL SELECT 'guests', to_json(t) FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM guests) t
        UNION ALL SELECT 'staff', to_json(t) FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM staff) t
        UNION ALL SELECT 'bookings', to_json(t) FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM bookings) t
        UNION ALL SELECT 'services', to_json(t) FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM services) t
    )
)
