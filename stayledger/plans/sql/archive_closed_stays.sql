WITH placed AS (
    SELECT booking_id, strftime(check_out, '%Y-%m') AS month FROM bookings WHERE check_out < TIMESTAMP '2024-01-01'
),
items AS (
    SELECT booking_id, 1 AS booking FROM bookings
    UNION ALL BY NAME SELECT booking_id, 1 AS service, service_cost FROM services
    UNION ALL BY NAME SELECT booking_id, total_charges FROM earning_stays
    UNION ALL BY NAME SELECT NULL AS booking_id
)
SELECT coalesce(month, 'live') AS location, count(booking) AS bookings, count(service) AS services,
       CAST(coalesce(sum(service_cost), 0) AS DECIMAL(18, 2)) AS service_charges,
       CAST(coalesce(sum(total_charges), 0) AS DECIMAL(18, 2)) AS revenue
FROM items LEFT JOIN placed USING (booking_id)
GROUP BY ALL
