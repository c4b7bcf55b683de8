-- Whole numbers of ten-thousandths keep the division exact.
WITH scaled AS (
    SELECT *, (quantity::DECIMAL(28, 4) * 10000)::HUGEINT AS units,
           units * (price::DECIMAL(28, 4) * 10000)::HUGEINT AS amount
    FROM {clean_trades}
), days AS (
    SELECT account_id, symbol, trade_date,
           sum(units) FILTER (trade_type = 'buy') AS bought,
           sum(amount) FILTER (trade_type = 'buy') AS paid,
           sum(units) FILTER (trade_type = 'sell') AS sold,
           sum(amount) FILTER (trade_type = 'sell') AS received,
           least(bought, sold) AS both_ways
    FROM scaled
    GROUP BY 1, 2, 3
    HAVING bought > 0 AND sold > 0
)
SELECT account_id, symbol, trade_date,
       (both_ways::DECIMAL(28, 0) * 0.0001)::DECIMAL(28, 4) AS quantity,
       (((both_ways * paid // bought + 500000) // 1000000)::DECIMAL(28, 0) * 0.01)::DECIMAL(30, 2)
           AS buy_value,
       (((both_ways * received // sold + 500000) // 1000000)::DECIMAL(28, 0) * 0.01)::DECIMAL(30, 2)
           AS sell_value,
       (sell_value - buy_value)::DECIMAL(30, 2) AS realized_pnl
FROM days
