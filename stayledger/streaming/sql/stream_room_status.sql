SELECT r.room_num, count(booking_id) AS open_bookings, count(booking_id) > 0 AS is_occupied
FROM rooms r LEFT JOIN merged_bookings b ON b.room_num = r.room_num AND check_out IS NULL
GROUP BY r.room_num
