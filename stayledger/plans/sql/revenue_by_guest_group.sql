WITH grouped AS (
    SELECT room_type, total_charges,
           CASE WHEN lower(gender) IN ('m', 'f', 'o') THEN lower(gender) ELSE 'unknown' END AS gender,
           CAST(strftime(check_in, '%Y%m%d') AS INTEGER) - CAST(strftime(birth_date, '%Y%m%d') AS INTEGER) AS apart
    FROM earning_stays
)
SELECT room_type, gender,
       CASE WHEN apart >= 0 THEN CAST(apart // 100000 * 10 AS VARCHAR) ELSE 'unknown' END AS age_band,
       count(*) AS bookings, CAST(sum(total_charges) AS DECIMAL(18, 2)) AS revenue
FROM grouped GROUP BY ALL
