SELECT s.*,
       r.last_trade_date AS trade_date,
       if(trade_date < DATE '2024-07-23', 'Before 2024-07-23', 'After 2024-07-23') AS date_group
FROM long_term_statement s
LEFT JOIN {residual_totals} r
  ON s.account_id = r.account_id
 AND s.symbol = r.symbol
 AND round(s.sell_value, 2) = round(r.total_trade_value, 2)
