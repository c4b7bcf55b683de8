SELECT account_id, symbol, last_trade_date, past_trade_date,
       (t.total_quantity - coalesce(s.quantity, 0))::DECIMAL(28, 4) AS total_quantity,
       (t.total_trade_value - coalesce(s.sell_value, 0))::DECIMAL(32, 4) AS total_trade_value
FROM {symbol_totals} t
LEFT JOIN {short_term_leftovers} s USING (account_id, symbol)
