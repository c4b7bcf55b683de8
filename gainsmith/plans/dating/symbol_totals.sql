SELECT account_id, symbol,
       max(b.last_trade_date) AS last_trade_date,
       min(b.last_trade_date) AS past_trade_date,
       sum(total_quantity)::DECIMAL(28, 4) AS total_quantity,
       sum(total_trade_value)::DECIMAL(30, 2) AS total_trade_value
FROM {period_buckets} b
GROUP BY 1, 2
