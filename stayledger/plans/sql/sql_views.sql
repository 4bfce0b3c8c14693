SELECT room_num, r.room_type, CASE WHEN is_occupied THEN 'occupied' ELSE 'vacant' END AS room_state,
       count(booking_id) AS reservations, CAST(coalesce(sum(total_charges), 0) AS DECIMAL(18, 2)) AS revenue
FROM typed_rooms r
LEFT JOIN (SELECT * FROM charged_stays JOIN guests USING (guest_id)) USING (room_num)
WHERE is_occupied IS NOT NULL
GROUP BY ALL
