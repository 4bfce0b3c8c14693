SELECT staff_id, lower(job_position) AS position_group, count(service_id) AS services,
       count(DISTINCT booking_id) AS bookings_served,
       CAST(coalesce(sum(service_cost), 0) AS DECIMAL(18, 2)) AS service_charges,
       rank() OVER (PARTITION BY lower(job_position) ORDER BY count(service_id) DESC) AS place
FROM staff LEFT JOIN services USING (staff_id)
GROUP BY staff_id, job_position
