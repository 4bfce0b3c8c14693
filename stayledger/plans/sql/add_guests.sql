WITH judged AS (
    SELECT *, valid AND email || first_name || last_name || phone || gender || address IS NOT NULL AS ok
    FROM guest_calls WHERE op = 'add'
)
SELECT seq, 'OK' AS status,
       (SELECT coalesce(max(guest_id), 0) FROM guests) + row_number() OVER (ORDER BY seq) AS guest_id,
       email, first_name, middle_initial, last_name, phone, gender, birth_date, address
FROM judged WHERE ok
UNION ALL BY NAME
SELECT seq, 'INVALID_VALUE' AS status FROM judged WHERE NOT ok
