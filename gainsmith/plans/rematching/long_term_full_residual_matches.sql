WITH short_values AS (
    SELECT account_id, symbol, sum(sell_value) AS short_value FROM short_term_statement GROUP BY ALL
), unclaimed AS (
    SELECT account_id, symbol, max(last_trade_date) AS day
    FROM {period_buckets} b
    ANTI JOIN short_term_statement s
      ON s.account_id = b.account_id AND s.symbol = b.symbol AND s.sell_value = b.total_trade_value
    GROUP BY ALL
), judged AS (
    SELECT s.*, day,
           coalesce(round(sell_value, 2) = round(total_trade_value - coalesce(short_value, 0), 2),
                    false) AS matched
    FROM long_term_statement s
    LEFT JOIN {symbol_totals} USING (account_id, symbol)
    LEFT JOIN short_values USING (account_id, symbol)
    LEFT JOIN unclaimed USING (account_id, symbol)
)
SELECT * EXCLUDE (day, matched),
       if(matched, day, NULL) AS trade_date,
       if(trade_date < DATE '2024-07-23', 'Before 2024-07-23', 'After 2024-07-23') AS date_group,
       matched
FROM judged
