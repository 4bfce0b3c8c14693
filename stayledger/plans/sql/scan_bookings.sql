SELECT * REPLACE (CAST(misc_charges AS DECIMAL(38, 2)) AS misc_charges) FROM bookings
