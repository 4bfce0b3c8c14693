SELECT guest_id, count(booking_id) AS stays, count(booking_id) FILTER (check_out IS NULL) AS open_stays,
       min(check_in) AS first_check_in, max(check_in) AS last_check_in,
       CAST(coalesce(sum(total_charges), 0) AS DECIMAL(18, 2)) AS revenue
FROM guests
LEFT JOIN bookings USING (guest_id)
LEFT JOIN (SELECT booking_id, total_charges FROM earning_stays) USING (booking_id)
GROUP BY guest_id
