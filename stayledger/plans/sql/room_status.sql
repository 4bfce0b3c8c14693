WITH counted AS (
    SELECT r.room_num, r.is_occupied AS was_occupied, count(booking_id) AS open_bookings
    FROM rooms r LEFT JOIN bookings b ON b.room_num = r.room_num AND check_out IS NULL
    GROUP BY ALL
)
SELECT room_num, open_bookings, open_bookings > 0 AS is_occupied, was_occupied,
       was_occupied IS DISTINCT FROM (open_bookings > 0) AS changed, open_bookings = 0 AS as_written
FROM counted
