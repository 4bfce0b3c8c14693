WITH once AS (SELECT DISTINCT *, received_at > ts + INTERVAL 24 HOUR AS late FROM desk_log)
SELECT CAST(ts AS DATE) AS call_date,
       CASE WHEN op IN ('check_in', 'check_out', 'cancel', 'service', 'misc') THEN op ELSE 'other' END AS op,
       count(*) FILTER (NOT late) AS calls, count(*) FILTER (late) AS late_calls,
       CAST(coalesce(sum(amount) FILTER (NOT late), 0) AS DECIMAL(18, 2)) AS amount
FROM once GROUP BY 1, 2
