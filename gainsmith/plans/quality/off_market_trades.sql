WITH trades AS (
    FROM {clean_trades}
), days AS (
    SELECT symbol, trade_date, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price,
           count(*) AS day_trades
    FROM trades
    GROUP BY 1, 2
)
SELECT trade_id, account_id, symbol, trade_date, price, median_price, day_trades,
       price::DOUBLE / median_price::DOUBLE AS price_ratio
FROM trades JOIN days USING (symbol, trade_date)
WHERE day_trades >= 3 AND 5 * abs(price::DECIMAL(20, 4) - median_price) > median_price
