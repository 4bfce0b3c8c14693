SELECT staff_id, any_value(COLUMNS(* EXCLUDE (staff_id, seq)) ORDER BY seq DESC NULLS LAST), count(seq) AS patches
FROM (
    SELECT * FROM staff
    UNION ALL BY NAME
    SELECT * EXCLUDE (ts, op, received_at, valid) FROM staff_calls
    WHERE op = 'patch' AND valid AND staff_id IN (SELECT staff_id FROM staff)
)
GROUP BY staff_id
