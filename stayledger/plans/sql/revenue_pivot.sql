SELECT coalesce(max(revenue) FILTER (type_key = 'pavilion'), 0) AS revenue_pavilion,
       coalesce(max(revenue) FILTER (type_key = 'loft'), 0) AS revenue_loft,
       coalesce(max(revenue) FILTER (type_key = 'courtyard'), 0) AS revenue_courtyard,
       coalesce(max(revenue) FILTER (type_key = 'tree house'), 0) AS revenue_tree_house
FROM type_revenue
