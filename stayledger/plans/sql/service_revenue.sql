SELECT room_type, service_name, count(*) AS services, count(DISTINCT booking_id) AS bookings,
       count(*) - count(service_cost) AS unpriced,
       CAST(coalesce(sum(service_cost), 0) AS DECIMAL(18, 2)) AS service_charges
FROM named_services JOIN bookings USING (booking_id) JOIN typed_rooms USING (room_num)
GROUP BY ALL
