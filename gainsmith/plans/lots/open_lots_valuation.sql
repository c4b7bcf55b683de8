WITH used AS (
    SELECT buy_trade_id AS trade_id, sum(quantity) AS units_sold
    FROM {fifo_lot_gains}
    WHERE sell_date <= DATE '2025-03-31'
    GROUP BY 1
), held AS (
    SELECT *, quantity - coalesce(units_sold, 0) AS units
    FROM {clean_trades} LEFT JOIN used USING (trade_id)
    WHERE trade_type = 'buy' AND trade_date <= DATE '2025-03-31' AND units > 0
), closes AS (
    FROM closing_prices
    WHERE close_price IS NOT NULL AND price_date <= DATE '2025-03-31'
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY price_date DESC, close_price DESC) = 1
)
SELECT trade_id AS buy_trade_id, account_id, symbol, trade_date AS buy_date,
       units::DECIMAL(18, 4) AS quantity,
       round(units * price, 2)::DECIMAL(30, 2) AS buy_value,
       close_price,
       round(units * close_price, 2)::DECIMAL(30, 2) AS market_value,
       (market_value - buy_value)::DECIMAL(30, 2) AS unrealized_pnl,
       if(DATE '2025-03-31' - trade_date > 365, 'long_term', 'short_term') AS type
FROM held LEFT JOIN closes USING (symbol)
