SELECT room_num, room_type, daily_cost,
       row_number() OVER (ORDER BY daily_cost DESC, type_key, room_num) AS list_position
FROM typed_rooms WHERE is_occupied
