WITH calls AS (SELECT DISTINCT seq, ts, booking_id FROM desk_requests WHERE op = 'check_out'),
closed AS (
    SELECT seq, date_trunc('second', ts) AS closed_at, c.service_charges,
           CAST(c.misc_charges AS DECIMAL(18, 2)) AS misc_charges,
           CAST((date_sub('day', b.check_in, closed_at) + 1) * daily_cost AS DECIMAL(18, 2)) AS room_charges
    FROM calls JOIN bookings b USING (booking_id) LEFT JOIN charged_stays c USING (booking_id)
    WHERE b.check_out IS NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY booking_id)
)
SELECT seq, booking_id, CASE WHEN closed_at IS NULL THEN 'BOOKING_NOT_OPEN' ELSE 'OK' END AS status,
       closed_at AS check_out, room_charges, service_charges, misc_charges,
       CAST(room_charges + service_charges + misc_charges AS DECIMAL(18, 2)) AS total_charges
FROM calls LEFT JOIN closed USING (seq)
