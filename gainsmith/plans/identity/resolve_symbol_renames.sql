SELECT n.symbol, trade_date, current_symbol, hops, count(*) AS row_count
FROM tradebook t
JOIN {followed_names} n ON n.symbol = replace(t.symbol, '-BE', '') AND day = trade_date
WHERE hops > 0
GROUP BY ALL
