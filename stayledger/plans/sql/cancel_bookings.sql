WITH judged AS (
    SELECT seq, c.booking_id, room_num, check_out,
           CASE WHEN b.booking_id IS NULL THEN 'BOOKING_NOT_FOUND'
                WHEN b.booking_id IN (SELECT booking_id FROM services) THEN 'BOOKING_HAS_SERVICES'
                WHEN seq > min(seq) OVER (PARTITION BY c.booking_id) THEN 'BOOKING_NOT_FOUND'
                ELSE 'OK' END AS status
    FROM (SELECT DISTINCT seq, booking_id FROM desk_requests WHERE op = 'cancel') c
    LEFT JOIN bookings b ON b.booking_id = c.booking_id
)
SELECT seq, booking_id, status, CASE WHEN status = 'OK' AND check_out IS NULL THEN room_num END AS freed_room
FROM judged
