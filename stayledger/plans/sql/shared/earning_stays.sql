-- The bills that count as revenue.
SELECT * FROM charged_stays JOIN guests USING (guest_id) WHERE total_charges IS NOT NULL
