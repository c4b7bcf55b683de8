SELECT account_id,
       replace(symbol, '-BE', '') AS symbol,
       if(trade_date < DATE '2024-07-23', 'Before 2024-07-23', 'After 2024-07-23') AS date_group,
       count(symbol) AS count,
       max(trade_date) AS last_trade_date,
       sum(quantity)::DECIMAL(28, 4) AS total_quantity,
       sum(round(price::DECIMAL(19, 4) * quantity, 2))::DECIMAL(30, 2) AS total_trade_value
FROM tradebook
WHERE trade_type = 'sell'
GROUP BY 1, 2, 3
