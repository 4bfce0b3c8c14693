SELECT DISTINCT r.room_type AS spelling, coalesce(revenue, 0) AS revenue
FROM rooms r LEFT JOIN type_revenue ON type_key = lower(strip_accents(r.room_type))
WHERE r.room_type IS NOT NULL
