SELECT room_type, billed_days, count(*) AS bookings,
       count(*) FILTER (billed_days > CAST(check_out AS DATE) - CAST(check_in AS DATE)) AS above_nights,
       max(share) AS cumulative_share
FROM (
    SELECT *, cume_dist() OVER (PARTITION BY room_type ORDER BY billed_days) AS share
    FROM charged_stays WHERE check_out IS NOT NULL
)
GROUP BY room_type, billed_days
