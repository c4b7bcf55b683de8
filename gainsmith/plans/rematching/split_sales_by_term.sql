WITH sells AS (
    SELECT *,
           sum(quantity) OVER (
               PARTITION BY account_id, symbol
               ORDER BY trade_date, executed_at NULLS LAST, trade_id) AS sold
    FROM {clean_trades}
    WHERE trade_type = 'sell'
), stated AS (
    SELECT account_id, symbol, sum(quantity) AS units
    FROM long_term_statement
    WHERE quantity > 0
    GROUP BY ALL
), divided AS (
    SELECT *,
           least(sold, coalesce(units, 0)) - least(sold - quantity, coalesce(units, 0))
               AS long_units
    FROM sells LEFT JOIN stated USING (account_id, symbol)
), pieces AS (
    SELECT *, 'long_term' AS type, long_units AS piece FROM divided
    UNION ALL
    SELECT *, 'short_term', quantity - long_units FROM divided
)
SELECT trade_id, type, account_id, symbol, trade_date,
       if(trade_date < DATE '2024-07-23', 'Before 2024-07-23', 'After 2024-07-23') AS date_group,
       piece::DECIMAL(18, 4) AS quantity,
       round(piece * price, 2)::DECIMAL(30, 2) AS sell_value
FROM pieces
WHERE piece > 0
