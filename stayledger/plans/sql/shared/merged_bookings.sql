-- The bookings after their captured changes.
SELECT booking_id, room_num, guest_id, check_in, check_out, misc_charges, seq AS last_seq
FROM (SELECT * FROM bookings UNION ALL BY NAME SELECT * FROM booking_changes WHERE op IN ('insert', 'update', 'delete'))
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY seq DESC NULLS LAST) = 1 AND op IS DISTINCT FROM 'delete'
