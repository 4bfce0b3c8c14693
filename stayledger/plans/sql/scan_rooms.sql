SELECT * FROM rooms
