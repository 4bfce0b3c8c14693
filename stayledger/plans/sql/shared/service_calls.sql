-- Each service request once, with its cost and status.
SELECT DISTINCT seq, r.staff_id, r.booking_id, round(CAST(amount AS DECIMAL(18, 2))) AS cost,
       CASE WHEN job_position IS NULL THEN 'STAFF_UNAVAILABLE'
            WHEN description IS NULL OR length(description) > 255 OR abs(cost) > 99999999 THEN 'INVALID_VALUE'
            WHEN r.booking_id IS NOT NULL AND b.booking_id IS NULL THEN 'BOOKING_NOT_FOUND'
            ELSE 'OK' END AS status
FROM desk_requests r
LEFT JOIN staff s ON r.staff_id = s.staff_id
LEFT JOIN bookings b ON r.booking_id = b.booking_id
WHERE op = 'service'
