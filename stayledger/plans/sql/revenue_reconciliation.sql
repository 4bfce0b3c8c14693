WITH classed AS (
    SELECT b.booking_id, c.room_charges, b.misc_charges,
           CASE WHEN r.room_num IS NULL THEN 'NO_ROOM' WHEN c.booking_id IS NULL THEN 'NO_ROOM_TYPE'
                WHEN b.check_out IS NULL THEN 'OPEN' WHEN b.misc_charges IS NULL THEN 'NULL_MISC'
                WHEN g.guest_id IS NULL THEN 'NO_GUEST' ELSE 'EARNED' END AS category
    FROM bookings b
    LEFT JOIN rooms r ON r.room_num = b.room_num
    LEFT JOIN charged_stays c ON c.booking_id = b.booking_id
    LEFT JOIN guests g ON g.guest_id = b.guest_id
),
items AS (
    SELECT * FROM classed
    UNION ALL BY NAME
    SELECT coalesce(category, 'NO_BOOKING') AS category, service_id, service_cost
    FROM services LEFT JOIN classed USING (booking_id)
    UNION ALL BY NAME
    SELECT unnest(['NO_BOOKING', 'NO_ROOM', 'NO_ROOM_TYPE', 'OPEN', 'NULL_MISC', 'NO_GUEST', 'EARNED']) AS category
)
SELECT category, count(booking_id) AS bookings, count(service_id) AS services,
       CAST(coalesce(sum(room_charges), 0) AS DECIMAL(18, 2)) AS room_charges,
       CAST(coalesce(sum(service_cost), 0) AS DECIMAL(18, 2)) AS service_charges,
       CAST(coalesce(sum(misc_charges), 0) AS DECIMAL(18, 2)) AS misc_charges
FROM items GROUP BY category
