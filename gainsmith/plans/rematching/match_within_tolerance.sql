SELECT s.* EXCLUDE (row_id),
       last_trade_date AS trade_date,
       date_group,
       (sell_value - total_trade_value)::DECIMAL(18, 4) AS gap
FROM (SELECT *, row_number() OVER () AS row_id FROM {short_term_leftovers}) s
JOIN {period_buckets} USING (account_id, symbol)
WHERE last_trade_date IS NOT NULL AND abs(sell_value - total_trade_value) <= 0.05
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY abs(gap), date_group DESC) = 1
