-- One row per well-formed line and column of its table: the text, its value if it is a number, and its fault.
WITH cells AS (
    SELECT line_no, r.*, json_exists(object, '$.' || column_name) AS given,
           json_extract_string(object, '$.' || column_name) AS raw
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS object FROM import_lines)
    JOIN column_rules r USING (target_table)
    WHERE json_type(object) = 'OBJECT'
)
SELECT *,
       CASE form
           WHEN 'text' THEN true
           WHEN 'boolean' THEN lower(raw) IN ('true', 'false', '1', '0')
           WHEN 'money' THEN regexp_full_match(raw, '-?\d+(\.\d+)?')
           WHEN 'date' THEN regexp_full_match(raw, '\d{4}-\d\d-\d\d')
                            AND raw NOT LIKE '0000%' AND try_cast(raw AS DATE) IS NOT NULL
           WHEN 'time' THEN regexp_full_match(raw, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                            AND raw NOT LIKE '0000%' AND try_cast(raw AS TIMESTAMP) IS NOT NULL
           ELSE regexp_full_match(raw, '-?\d+')
       END AS readable,
       CASE WHEN NOT readable THEN NULL
            WHEN form = 'money' THEN try_cast(raw AS DECIMAL(10, 2))
            WHEN form = 'int' THEN try_cast(raw AS INTEGER)
            WHEN form = 'bigint' THEN try_cast(raw AS BIGINT)
       END AS number,
       CASE WHEN raw IS NULL THEN NULL
            WHEN length(raw) > longest THEN 'TOO_LONG'
            WHEN NOT readable THEN 'UNREADABLE'
            WHEN form IN ('money', 'int', 'bigint') AND number IS NULL THEN 'OUT_OF_RANGE'
            WHEN form = 'money' AND abs(number) >= 100000000 THEN 'OUT_OF_RANGE'
            WHEN ends_with(column_name, '_id') AND number < 0 THEN 'OUT_OF_RANGE'
       END AS fault
FROM cells
