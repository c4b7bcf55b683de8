WITH trades AS (
    FROM {running_units}
), lots AS (
    SELECT s AS sell, b AS buy,
           least(s.taken, b.bought) - greatest(s.taken_before, b.bought - b.quantity) AS units
    FROM trades s JOIN trades b USING (account_id, symbol)
    WHERE s.trade_type = 'sell' AND b.trade_type = 'buy'
      AND b.bought > s.taken_before AND b.bought - b.quantity < s.taken
    UNION ALL
    SELECT s, NULL, quantity - (taken - taken_before) FROM trades s WHERE trade_type = 'sell'
)
SELECT sell.trade_id AS sell_trade_id, buy.trade_id AS buy_trade_id, sell.account_id, sell.symbol,
       buy.trade_date AS buy_date, sell.trade_date AS sell_date,
       units::DECIMAL(18, 4) AS quantity,
       round(units * buy.price, 2)::DECIMAL(30, 2) AS buy_value,
       round(units * sell.price, 2)::DECIMAL(30, 2) AS sell_value,
       (sell_value - buy_value)::DECIMAL(30, 2) AS realized_pnl,
       CASE
           WHEN buy_date IS NULL THEN 'uncovered'
           WHEN sell_date - buy_date > 365 THEN 'long_term'
           ELSE 'short_term'
       END AS type,
       if(sell_date < DATE '2024-07-23', 'Before 2024-07-23', 'After 2024-07-23') AS date_group
FROM lots
WHERE units > 0
