SELECT *
FROM (
    SELECT * EXCLUDE (received_at) REPLACE (replace(symbol, '-BE', '') AS symbol)
    FROM tradebook
    QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY received_at DESC) = 1
)
WHERE symbol <> '' AND trade_type IN ('buy', 'sell') AND trade_date IS NOT NULL
  AND quantity > 0 AND price > 0
