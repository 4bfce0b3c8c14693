WITH stays AS (
    SELECT booking_id, room_num, check_in, coalesce(check_out, TIMESTAMP 'infinity') AS ends
    FROM bookings WHERE ends > check_in
)
SELECT s.booking_id, s.room_num, count(*) AS clashes,
       bool_or((o.check_in, o.booking_id) < (s.check_in, s.booking_id)) AS room_was_taken
FROM stays s
JOIN stays o ON o.room_num = s.room_num AND o.booking_id <> s.booking_id AND o.check_in < s.ends AND s.check_in < o.ends
GROUP BY ALL
