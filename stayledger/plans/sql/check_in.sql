WITH calls AS (
    SELECT DISTINCT seq, ts, c.room_num, c.guest_id, is_occupied, r.room_num IS NOT NULL AS room_known,
           c.guest_id IS NULL OR g.guest_id IS NOT NULL AS guest_fine
    FROM desk_requests c
    LEFT JOIN rooms r ON r.room_num = c.room_num
    LEFT JOIN guests g ON g.guest_id = c.guest_id
    WHERE op = 'check_in'
),
judged AS (
    SELECT *, CASE WHEN NOT room_known THEN 'ROOM_NOT_FOUND'
                   WHEN is_occupied THEN 'ROOM_OCCUPIED'
                   WHEN seq > min(seq) FILTER (guest_fine AND NOT is_occupied) OVER (PARTITION BY room_num)
                       THEN 'ROOM_OCCUPIED'
                   WHEN is_occupied IS NULL THEN 'ROOM_STATUS_UNKNOWN'
                   WHEN NOT guest_fine THEN 'GUEST_NOT_FOUND'
                   ELSE 'OK' END AS status
    FROM calls
)
SELECT seq, room_num, guest_id, status,
       (SELECT coalesce(max(booking_id), 0) FROM bookings) + row_number() OVER (ORDER BY seq) AS booking_id,
       date_trunc('second', ts) AS check_in
FROM judged WHERE status = 'OK'
UNION ALL BY NAME
SELECT seq, room_num, guest_id, status FROM judged WHERE status <> 'OK'
