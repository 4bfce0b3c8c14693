SELECT room_type,
       CAST(row_number() OVER (PARTITION BY room_type ORDER BY sum(total_charges) DESC, guest_id) AS INTEGER) AS place,
       guest_id, first_name, last_name, count(*) AS bookings, CAST(sum(total_charges) AS DECIMAL(18, 2)) AS revenue
FROM earning_stays
GROUP BY room_type, guest_id, first_name, last_name
QUALIFY place <= 10
