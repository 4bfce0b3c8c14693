SELECT booking_id, room_charges, service_charges, CAST(misc_charges AS DECIMAL(18, 2)) AS misc_charges, total_charges
FROM charged_stays
