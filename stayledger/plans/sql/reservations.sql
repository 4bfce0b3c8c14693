SELECT booking_id, first_name, middle_initial, last_name, room_num, room_type,
       check_in AS check_in_time, check_out AS check_out_time
FROM bookings JOIN guests USING (guest_id) JOIN typed_rooms USING (room_num)
