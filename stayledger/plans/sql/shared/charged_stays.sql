-- Bookings whose room and room type are known, with their bill.
SELECT b.*, r.room_type, r.type_key, r.daily_cost,
       date_sub('day', check_in, check_out) + 1 AS billed_days,
       CAST(billed_days * daily_cost AS DECIMAL(18, 2)) AS room_charges,
       coalesce(s.services, 0) AS services,
       CAST(coalesce(s.cost, 0) AS DECIMAL(18, 2)) AS service_charges,
       CAST(room_charges + service_charges + misc_charges AS DECIMAL(18, 2)) AS total_charges
FROM bookings b
JOIN typed_rooms r USING (room_num)
LEFT JOIN (SELECT booking_id, count(*) AS services, sum(service_cost) AS cost FROM services GROUP BY ALL) s
    USING (booking_id)
