SELECT ask_no, asked, coalesce(revenue, 0) AS revenue
FROM (VALUES (1, 'CABANA'), (2, 'courtyard'), (3, 'igloo'), (4, NULL)) questions(ask_no, asked)
LEFT JOIN type_revenue ON type_key = lower(strip_accents(asked))
