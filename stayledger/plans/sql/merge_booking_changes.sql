SELECT * FROM merged_bookings
