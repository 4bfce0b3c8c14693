SELECT seq, staff_id, booking_id, status,
       (SELECT coalesce(max(service_id), 0) FROM services) + row_number() OVER (ORDER BY seq) AS service_id,
       CAST(cost AS DECIMAL(10, 2)) AS service_cost
FROM service_calls WHERE status = 'OK'
UNION ALL BY NAME
SELECT seq, staff_id, booking_id, status FROM service_calls WHERE status <> 'OK'
