-- Each guest request once, with whether the fields it has are valid.
SELECT DISTINCT * REPLACE (try_cast(birth_date AS DATE) AS birth_date),
       (length(email) > 50 OR length(first_name) > 50 OR length(last_name) > 50 OR length(address) > 255
        OR length(middle_initial) > 1 OR length(gender) > 1 OR length(CAST(phone AS VARCHAR)) <> 10
        OR NOT regexp_full_match(birth_date, '\d{4}-\d\d-\d\d') OR birth_date LIKE '0000%'
        OR (birth_date IS NOT NULL AND try_cast(birth_date AS DATE) IS NULL)) IS NOT TRUE AS valid
FROM guest_requests
