WITH charged AS (SELECT * FROM named_services WHERE service_cost > 0),
usual AS (SELECT service_name, quantile_disc(service_cost, 0.5) AS usual_cost FROM charged GROUP BY ALL)
SELECT service_id, booking_id, service_name, service_cost, usual_cost
FROM charged JOIN usual USING (service_name)
WHERE service_cost > 5 * usual_cost
