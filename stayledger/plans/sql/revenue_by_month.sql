WITH counted AS (
    SELECT room_type, total_charges, check_out - INTERVAL 1 YEAR AS year_ago,
           unnest([strftime(check_out, '%Y-%m'), strftime(check_out, '%Y'), 'all']) AS period,
           unnest([strftime(year_ago, '%Y-%m'), strftime(year_ago, '%Y'), NULL]) AS period_before
    FROM earning_stays
),
periods AS (
    SELECT room_type, period, period_before, count(*) AS bookings,
           CAST(sum(total_charges) AS DECIMAL(18, 2)) AS revenue
    FROM counted GROUP BY ALL
)
SELECT p.room_type, p.period, p.bookings, p.revenue,
       CAST(p.revenue AS DOUBLE) / nullif(CAST(sum(p.revenue) OVER (PARTITION BY p.period) AS DOUBLE), 0) AS share,
       b.revenue AS revenue_year_before
FROM periods p
LEFT JOIN periods b ON b.room_type = p.room_type AND b.period = p.period_before
