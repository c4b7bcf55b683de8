SELECT s.*,
       past_trade_date AS trade_date,
       if(trade_date < DATE '2024-07-23', 'Before 2024-07-23', 'After 2024-07-23') AS date_group
FROM {short_term_leftovers} s
LEFT JOIN {symbol_totals} t USING (account_id, symbol)
