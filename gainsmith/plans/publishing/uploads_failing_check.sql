SELECT DISTINCT account_id
FROM (FROM {uploaded_statements} UNION ALL BY NAME FROM {uploaded_gains})
GROUP BY account_id, symbol, quantity, buy_value, sell_value, realized_pnl, type
HAVING 2 * count(date_group) <> count(*)
