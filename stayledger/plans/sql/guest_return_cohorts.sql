WITH visits AS (
    SELECT guest_id, check_in,
           CAST(date_trunc('month', min(check_in) OVER (PARTITION BY guest_id)) AS DATE) AS cohort_month
    FROM bookings JOIN guests USING (guest_id)
),
cohorts AS (SELECT cohort_month, count(DISTINCT guest_id) AS cohort_guests FROM visits GROUP BY ALL)
SELECT cohort_month, CAST(date_diff('month', cohort_month, CAST(check_in AS DATE)) AS INTEGER) AS months_later,
       count(DISTINCT guest_id) AS active_guests, cohort_guests, count(DISTINCT guest_id) / cohort_guests AS return_rate
FROM visits JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_later, cohort_guests
