-- What every room type has earned.
SELECT room_type, lower(strip_accents(room_type)) AS type_key, count(booking_id) AS earning_bookings,
       CAST(coalesce(sum(total_charges), 0) AS DECIMAL(18, 2)) AS revenue
FROM room_types LEFT JOIN earning_stays USING (room_type)
GROUP BY room_type
