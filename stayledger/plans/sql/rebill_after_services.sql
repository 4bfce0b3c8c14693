SELECT booking_id, count(*) AS new_services, CAST(coalesce(sum(cost), 0) AS DECIMAL(18, 2)) AS added_charges,
       total_charges AS old_total, CAST(total_charges + added_charges AS DECIMAL(18, 2)) AS new_total,
       check_out IS NOT NULL AS after_check_out
FROM service_calls JOIN charged_stays USING (booking_id)
WHERE status = 'OK'
GROUP BY booking_id, total_charges, check_out
