SELECT booking_id, room_charges, service_charges, CAST(misc_charges AS DECIMAL(18, 2)) AS misc_charges, total_charges
FROM charged_stays
WHERE booking_id IN (SELECT booking_id FROM desk_requests WHERE op IN ('check_out', 'cancel'))
