SELECT * FROM room_types
