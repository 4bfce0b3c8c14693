WITH steps AS (
    SELECT * FROM guests
    UNION ALL BY NAME
    SELECT * EXCLUDE (op, received_at, valid) FROM guest_calls
    WHERE op = 'patch' AND valid AND guest_id IN (SELECT guest_id FROM guests)
),
states AS (
    SELECT guest_id, seq, ts,
           last_value(COLUMNS(* EXCLUDE (guest_id, seq, ts)) IGNORE NULLS)
               OVER (PARTITION BY guest_id ORDER BY seq NULLS FIRST)
    FROM steps
),
versions AS (
    SELECT *, (email, first_name, middle_initial, last_name, phone, gender, birth_date, address) AS details
    FROM states
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY guest_id ORDER BY seq NULLS FIRST)
)
SELECT guest_id, row_number() OVER life - 1 AS version, * EXCLUDE (guest_id, seq, ts, details),
       seq AS from_seq, ts AS valid_from, lead(ts) OVER life AS valid_to
FROM versions
WINDOW life AS (PARTITION BY guest_id ORDER BY seq NULLS FIRST)
