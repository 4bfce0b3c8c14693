SELECT room_num, room_type,
       NOT EXISTS (SELECT 1 FROM bookings b WHERE b.room_num = r.room_num AND check_out IS NULL) AS is_occupied
FROM rooms r
