SELECT room_type, earning_bookings, revenue FROM type_revenue
