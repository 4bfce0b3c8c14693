-- The guests after their valid patches.
SELECT guest_id, any_value(COLUMNS(* EXCLUDE (guest_id, seq)) ORDER BY seq DESC NULLS LAST),
       count(seq) AS patches, max(seq) AS last_seq
FROM (
    SELECT * FROM guests
    UNION ALL BY NAME
    SELECT * EXCLUDE (ts, op, received_at, valid) FROM guest_calls
    WHERE op = 'patch' AND valid AND guest_id IN (SELECT guest_id FROM guests)
)
GROUP BY guest_id
