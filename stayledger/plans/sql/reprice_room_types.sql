WITH offers AS (
    SELECT lower(strip_accents(n.raw)) AS type_key, arg_max(c.number, line_no) AS cost
    FROM import_cells n JOIN import_cells c USING (line_no)
    WHERE n.column_name = 'room_type' AND c.column_name = 'daily_cost' AND c.fault IS NULL AND c.number > 0
    GROUP BY ALL
),
rates AS (
    SELECT room_type, daily_cost AS old_cost, CAST(coalesce(cost, daily_cost) AS DECIMAL(10, 2)) AS new_cost
    FROM room_types LEFT JOIN offers ON type_key = lower(strip_accents(room_type))
)
SELECT room_type, old_cost, new_cost, CAST(coalesce(sum(total_charges), 0) AS DECIMAL(18, 2)) AS old_revenue,
       CAST(coalesce(sum(billed_days * new_cost + service_charges + misc_charges), 0) AS DECIMAL(18, 2)) AS new_revenue
FROM rates LEFT JOIN earning_stays USING (room_type)
GROUP BY ALL
