SELECT * REPLACE (replace(symbol, '-BE', '') AS symbol),
       price::DECIMAL(19, 4) * quantity AS exact_value,
       round(exact_value, 2) AS trade_value
FROM tradebook
WHERE trade_type = 'sell'
