SELECT type, match_method, date_group,
       count(*) AS review_count,
       count(*) FILTER (starts_with(lower(date_group), verdict)) AS confirmed_count,
       confirmed_count / review_count AS confirmed_share
FROM (SELECT DISTINCT account_id, symbol, type, match_method, date_group FROM {attribute_gains})
JOIN period_reviews USING (account_id, symbol)
WHERE term = type AND verdict IN ('before', 'after')
GROUP BY 1, 2, 3
