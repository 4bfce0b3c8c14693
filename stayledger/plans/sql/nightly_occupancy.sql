WITH calendar AS (
    SELECT room_type, (SELECT count(*) FROM typed_rooms r WHERE r.room_type = t.room_type) AS rooms,
           unnest(generate_series(TIMESTAMP '2021-01-02', TIMESTAMP '2025-01-01', INTERVAL 1 DAY)) AS midnight
    FROM room_types t
),
spans AS (
    SELECT room_type, room_num, check_in, check_out,
           unnest(generate_series(date_trunc('day', check_in), least(check_out, TIMESTAMP '2025-01-01'),
                                  INTERVAL 1 DAY)) AS midnight
    FROM bookings JOIN typed_rooms USING (room_num)
),
covered AS (SELECT * FROM spans WHERE midnight >= check_in AND (check_out IS NULL OR midnight < check_out))
SELECT room_type, CAST(midnight AS DATE) - 1 AS night, rooms, count(room_num) AS stays,
       count(DISTINCT room_num) AS occupied_rooms, count(DISTINCT room_num) / nullif(rooms, 0) AS occupancy
FROM calendar LEFT JOIN covered USING (room_type, midnight)
GROUP BY room_type, midnight, rooms
