-- Rooms whose type is known, with the type's own spelling.
SELECT r.room_num, r.is_occupied, t.*, lower(strip_accents(t.room_type)) AS type_key
FROM rooms r
JOIN room_types t ON lower(strip_accents(r.room_type)) = lower(strip_accents(t.room_type))
