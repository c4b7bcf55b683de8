SELECT account_id, symbol, quantity, buy_value, sell_value, realized_pnl, type,
       count(*) - count(match_method) AS expected_count,
       count(match_method) AS actual_count,
       if(expected_count > actual_count, 'missing', 'unexpected') AS side
FROM (FROM {tagged_statements} UNION ALL BY NAME FROM {attribute_gains})
GROUP BY 1, 2, 3, 4, 5, 6, 7
HAVING expected_count <> actual_count
