SELECT room_type, revenue FROM type_revenue
