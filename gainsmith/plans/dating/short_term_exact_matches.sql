SELECT s.*, b.last_trade_date AS trade_date, b.date_group
FROM short_term_statement s
JOIN {period_buckets} b
  ON s.account_id = b.account_id AND s.symbol = b.symbol AND s.sell_value = b.total_trade_value
WHERE b.last_trade_date IS NOT NULL
