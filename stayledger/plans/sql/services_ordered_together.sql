WITH items AS (
    SELECT DISTINCT booking_id, service_name FROM named_services WHERE booking_id IS NOT NULL AND service_name <> ''
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY service_name) AS baskets,
           (SELECT count(DISTINCT booking_id) FROM items) AS all_baskets
    FROM items
    QUALIFY 100 * baskets >= all_baskets
)
SELECT a.service_name AS name_a, b.service_name AS name_b, count(*) AS together,
       a.baskets AS baskets_a, b.baskets AS baskets_b, count(*) * a.all_baskets / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b ON a.booking_id = b.booking_id AND a.service_name < b.service_name
GROUP BY name_a, name_b, a.baskets, b.baskets, a.all_baskets
HAVING 100 * count(*) >= a.all_baskets
