SELECT seq, c.booking_id, CASE WHEN b.booking_id IS NULL THEN 'BOOKING_NOT_OPEN' ELSE 'OK' END AS status,
       CASE WHEN count(*) OVER posted = count(amount) OVER posted
            THEN CAST(misc_charges + sum(amount) OVER posted AS DECIMAL(18, 2)) END AS misc_charges
FROM (SELECT DISTINCT seq, booking_id, amount FROM desk_requests WHERE op = 'misc') c
LEFT JOIN bookings b ON b.booking_id = c.booking_id AND check_out IS NULL
WINDOW posted AS (PARTITION BY c.booking_id ORDER BY seq)
