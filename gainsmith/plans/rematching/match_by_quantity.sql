SELECT account_id, symbol, type, quantity, sell_value, g.date_group,
       last_trade_date AS proposed_date,
       b.date_group AS proposed_group,
       b.date_group <> g.date_group AS period_changes
FROM (SELECT *, row_number() OVER () AS row_id FROM {attribute_gains}) g
JOIN {period_buckets} b USING (account_id, symbol)
WHERE match_method IN ('fallback', 'unmatched')
  AND last_trade_date IS NOT NULL
  AND total_quantity = quantity
QUALIFY count(*) OVER (PARTITION BY row_id) = 1
