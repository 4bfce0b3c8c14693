WITH calls AS (
    SELECT *,
           op = 'add' AND valid AND email || first_name || last_name || phone || gender || address IS NOT NULL AS adds
    FROM (
        SELECT 'guests' AS table_name, *, guest_id AS id, guest_id IN (SELECT guest_id FROM guests) AS is_stored,
               (SELECT coalesce(max(guest_id), 0) FROM guests) AS highest
        FROM guest_calls
        UNION ALL BY NAME
        SELECT 'staff' AS table_name, *, staff_id AS id, staff_id IN (SELECT staff_id FROM staff) AS is_stored,
               (SELECT coalesce(max(staff_id), 0) FROM staff) AS highest
        FROM staff_calls
    )
),
counted AS (SELECT *, highest + count(*) FILTER (adds) OVER (PARTITION BY table_name ORDER BY seq) AS issued FROM calls)
SELECT table_name, seq,
       CASE WHEN op IS NULL OR op NOT IN ('add', 'patch') THEN 'UNKNOWN_OP'
            WHEN op = 'patch' AND (is_stored OR id BETWEEN highest + 1 AND issued) IS NOT TRUE THEN 'NOT_FOUND'
            WHEN adds OR (op = 'patch' AND valid) THEN 'OK'
            ELSE 'INVALID_VALUE' END AS status,
       CASE WHEN adds THEN issued WHEN status = 'OK' THEN id END AS person_id
FROM counted
