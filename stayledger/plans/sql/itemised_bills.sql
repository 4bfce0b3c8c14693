WITH lines AS (
    SELECT booking_id, 1 AS part, 'room' AS kind, CAST(NULL AS BIGINT) AS service_id,
           CAST(NULL AS VARCHAR) AS description, room_charges AS amount
    FROM charged_stays
    UNION ALL
    SELECT booking_id, 2, 'service', service_id, description, service_cost
    FROM services JOIN charged_stays USING (booking_id)
    UNION ALL
    SELECT booking_id, 3, 'misc', NULL, NULL, misc_charges FROM charged_stays
)
SELECT booking_id, row_number() OVER bill AS line_no, kind, service_id, description, amount,
       CAST(coalesce(sum(amount) OVER bill, 0) AS DECIMAL(18, 2)) AS running_total
FROM lines
WINDOW bill AS (PARTITION BY booking_id ORDER BY part, service_id)
