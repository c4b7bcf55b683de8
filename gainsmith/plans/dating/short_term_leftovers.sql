SELECT s.*
FROM short_term_statement s
ANTI JOIN {period_buckets} b
  ON s.account_id = b.account_id AND s.symbol = b.symbol AND s.sell_value = b.total_trade_value
