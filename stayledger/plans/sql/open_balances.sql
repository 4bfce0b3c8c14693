WITH staying AS (
    SELECT *, date_sub('day', check_in, TIMESTAMP '2025-01-01') + 1 AS days
    FROM charged_stays
    WHERE check_out IS NULL AND check_in <= TIMESTAMP '2025-01-01'
)
SELECT booking_id, guest_id, room_num, days AS billed_days,
       CAST(days * daily_cost AS DECIMAL(18, 2)) AS room_charges, service_charges,
       CAST(days * daily_cost + service_charges + misc_charges AS DECIMAL(18, 2)) AS balance
FROM staying
